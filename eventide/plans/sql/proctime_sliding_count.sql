-- Clicks per user over 8 s arrival-time windows starting every 5 s.
WITH r AS (SELECT user_name, p, p - p % 5000 AS s0 FROM (SELECT DISTINCT seq, user_name, epoch_us(arrival_ts) // 1000 AS p FROM pageviews)),
c AS (SELECT user_name, p, s0 AS s FROM r UNION ALL SELECT user_name, p, s0 - 5000 FROM r)
SELECT user_name, s AS stt, s + 8000 AS edt, count(*) AS cnt FROM c WHERE p < s + 8000 GROUP BY ALL
