-- Views per URL per 10 s window, dropping clicks whose window had closed
-- under a zero-delay watermark.
WITH r AS (SELECT DISTINCT seq, user_name, url, ts FROM pageviews),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb,
             ts - ((ts % 10000) + 10000) % 10000 AS stt FROM r),
c AS (SELECT *, CASE WHEN mb IS NULL OR mb < stt + 12000 THEN 'on_time'
                     WHEN mb < stt + 22000 THEN 'late' ELSE 'too_late' END AS cls FROM m)
SELECT url, stt, stt + 10000 AS edt, count(*) AS cnt FROM c WHERE mb IS NULL OR mb < stt + 10000 GROUP BY ALL
