-- Clicks per user per 8 s window of arrival time.
SELECT user_name, p - p % 8000 AS stt, p - p % 8000 + 8000 AS edt, count(*) AS cnt
FROM (SELECT DISTINCT seq, user_name, epoch_us(arrival_ts) // 1000 AS p FROM pageviews) GROUP BY ALL
