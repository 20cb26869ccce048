-- Views, visitors and views per visitor per URL and event-time hour.
SELECT url, ts - ((ts % 3600000) + 3600000) % 3600000 AS stt,
       ts - ((ts % 3600000) + 3600000) % 3600000 + 3600000 AS edt, count(*) AS pv,
       count(DISTINCT coalesce(user_name, chr(0) || 'null')) AS uv,
       count(*)::DOUBLE / count(DISTINCT coalesce(user_name, chr(0) || 'null')) AS ratio
FROM (SELECT DISTINCT * FROM pageviews) GROUP BY 1, 2, 3
