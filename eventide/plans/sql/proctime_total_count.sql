-- Clicks per 10 s window of arrival time.
SELECT p - p % 10000 AS stt, p - p % 10000 + 10000 AS edt, count(*) AS cnt
FROM (SELECT DISTINCT seq, user_name, epoch_us(arrival_ts) // 1000 AS p FROM pageviews) GROUP BY ALL
