-- Per event-time hour: on-time, late-but-counted and too-late clicks.
WITH r AS (SELECT DISTINCT seq, user_name, url, ts FROM pageviews),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb,
             ts - ((ts % 10000) + 10000) % 10000 AS stt FROM r),
c AS (SELECT *, CASE WHEN mb IS NULL OR mb < stt + 12000 THEN 'on_time'
                     WHEN mb < stt + 22000 THEN 'late' ELSE 'too_late' END AS cls FROM m)
SELECT ts - ((ts % 3600000) + 3600000) % 3600000 AS hour_start,
       count(*) FILTER (WHERE cls = 'on_time') AS on_time, count(*) FILTER (WHERE cls = 'late') AS late,
       count(*) FILTER (WHERE cls = 'too_late') AS too_late
FROM c GROUP BY 1
