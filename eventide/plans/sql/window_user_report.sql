-- Clicks per user per 10 s tumbling window.
SELECT user_name, ts - ((ts % 10000) + 10000) % 10000 AS stt,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS edt, count(*) AS cnt
FROM (SELECT DISTINCT * FROM pageviews) GROUP BY ALL
