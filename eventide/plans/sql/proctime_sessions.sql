-- Arrival-time sessions per user with an 8 s gap.
WITH f AS (SELECT *, CASE WHEN p - lag(p) OVER (PARTITION BY user_name ORDER BY p, seq) <= 8000
                     THEN 0 ELSE 1 END AS new FROM (SELECT DISTINCT seq, user_name, epoch_us(arrival_ts) // 1000 AS p FROM pageviews)),
g AS (SELECT *, sum(new) OVER (PARTITION BY user_name ORDER BY p, seq ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_name, min(p) AS stt, max(p) + 8000 AS edt, count(*) AS cnt FROM g GROUP BY user_name, sid
