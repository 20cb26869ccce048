-- Per user and 10 s window: bounds, click count and the report line.
WITH r AS (SELECT DISTINCT seq, user_name, ts, ts - ((ts % 10000) + 10000) % 10000 AS stt FROM pageviews)
SELECT user_name, stt, stt + 10000 AS edt, count(*) AS cnt,
       'window [' || stt || ', ' || (stt + 10000) || ') holds ' || count(*) || ' clicks of ' || coalesce(user_name, 'null') AS report
FROM r GROUP BY user_name, stt
