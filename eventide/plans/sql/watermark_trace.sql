-- Per click: running max event time, watermark 2 s behind, lag, and whether
-- it arrived behind the previous watermark.
WITH r AS (SELECT DISTINCT seq, user_name, url, ts FROM pageviews),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb,
             ts - ((ts % 10000) + 10000) % 10000 AS stt FROM r),
c AS (SELECT *, CASE WHEN mb IS NULL OR mb < stt + 12000 THEN 'on_time'
                     WHEN mb < stt + 22000 THEN 'late' ELSE 'too_late' END AS cls FROM m)
SELECT seq, ts, greatest(coalesce(mb, ts), ts) AS max_ts, greatest(coalesce(mb, ts), ts) - 2000 AS wm,
       greatest(coalesce(mb, ts), ts) - ts AS lag_ms, coalesce(ts <= mb - 2000, false) AS behind FROM c
