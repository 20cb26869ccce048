-- Clicks per user over 8 s windows starting at every multiple of 5 s.
WITH r AS (SELECT user_name, ts, ts - ((ts % 5000) + 5000) % 5000 AS s0 FROM (SELECT DISTINCT * FROM pageviews)),
c AS (SELECT user_name, ts, s0 AS s FROM r UNION ALL SELECT user_name, ts, s0 - 5000 FROM r)
SELECT user_name, s AS stt, s + 8000 AS edt, count(*) AS cnt
FROM c WHERE ts < s + 8000 GROUP BY ALL
