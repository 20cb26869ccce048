-- Occurrences of each space-separated word (trailing empty pieces dropped).
WITH r AS (SELECT DISTINCT seq, line FROM text_lines WHERE line IS NOT NULL),
t AS (SELECT seq, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS parts FROM r),
k AS (SELECT seq, unnest(parts) AS token, unnest(range(1, len(parts) + 1)) AS pos FROM t) SELECT token AS word, count(*) AS cnt FROM k GROUP BY 1
