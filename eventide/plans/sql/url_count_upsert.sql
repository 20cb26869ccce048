-- Strictly parsed click lines counted per URL and 10 s window, dropping a
-- record once the largest earlier event time reached its window end + 2 s.
WITH c AS (SELECT DISTINCT seq, value FROM click_lines WHERE value IS NOT NULL),
p AS (SELECT seq, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ','), ',') END AS parts FROM c),
v AS (SELECT seq, parts[2] AS url, CAST(parts[3] AS BIGINT) AS ts FROM p
      WHERE len(parts) >= 3 AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS BIGINT) IS NOT NULL),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb,
             ts - ((ts % 10000) + 10000) % 10000 AS stt FROM v)
SELECT url, stt, stt + 10000 AS edt, count(*) AS cnt FROM m WHERE mb IS NULL OR mb < stt + 12000 GROUP BY ALL
