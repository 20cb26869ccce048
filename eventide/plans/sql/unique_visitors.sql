-- Distinct visitors per 10 s window; a null user counts as one visitor.
SELECT ts - ((ts % 10000) + 10000) % 10000 AS stt,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS edt,
       count(DISTINCT coalesce(user_name, chr(0) || 'null')) AS uv
FROM (SELECT DISTINCT * FROM pageviews) GROUP BY 1, 2
