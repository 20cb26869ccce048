-- Views, distinct visitors (null is one visitor) and their ratio per 10 s window.
SELECT ts - ((ts % 10000) + 10000) % 10000 AS stt,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS edt, count(*) AS pv,
       count(DISTINCT coalesce(user_name, chr(0) || 'null')) AS uv,
       count(*)::DOUBLE / count(DISTINCT coalesce(user_name, chr(0) || 'null')) AS ratio
FROM (SELECT DISTINCT * FROM pageviews) GROUP BY 1, 2
