-- Views per URL per 10 s tumbling event-time window.
SELECT url, ts - ((ts % 10000) + 10000) % 10000 AS stt,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS edt, count(*) AS cnt
FROM (SELECT DISTINCT * FROM pageviews) GROUP BY ALL
