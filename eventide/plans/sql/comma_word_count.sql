-- Occurrences of each comma-separated untrimmed token.
WITH r AS (SELECT DISTINCT seq, line FROM text_lines WHERE line IS NOT NULL),
t AS (SELECT seq, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ','), ',') END AS parts FROM r)
SELECT token, count(*) AS cnt FROM (SELECT unnest(parts) AS token FROM t) GROUP BY 1
