-- Distinct per-user timers at watermark + 1 s, the watermark being M - 2001.
WITH r AS (SELECT DISTINCT seq, user_name, url, ts FROM pageviews),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb,
             ts - ((ts % 10000) + 10000) % 10000 AS stt FROM r),
c AS (SELECT *, CASE WHEN mb IS NULL OR mb < stt + 12000 THEN 'on_time'
                     WHEN mb < stt + 22000 THEN 'late' ELSE 'too_late' END AS cls FROM m)
SELECT user_name, coalesce(mb - 2001, -9223372036854775808) + 1000 AS timer_ts, count(*) AS n FROM c GROUP BY ALL
