-- Per 10 s window: clicks and distinct users (a null user counts once).
WITH r AS (SELECT DISTINCT seq, user_name, ts - ((ts % 10000) + 10000) % 10000 AS stt FROM pageviews)
SELECT stt, stt + 10000 AS edt, count(*) AS cnt, count(DISTINCT coalesce(user_name, chr(0) || 'null')) AS users
FROM r GROUP BY stt
