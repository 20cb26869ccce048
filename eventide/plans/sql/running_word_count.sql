-- Each word occurrence with the word's count so far in (seq, pos) order.
WITH r AS (SELECT DISTINCT seq, line FROM text_lines WHERE line IS NOT NULL),
t AS (SELECT seq, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS parts FROM r),
k AS (SELECT seq, unnest(parts) AS token, unnest(range(1, len(parts) + 1)) AS pos FROM t) SELECT seq, pos::INT AS pos, token AS word,
  count(*) OVER (PARTITION BY token ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS cnt FROM k
