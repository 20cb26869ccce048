-- Clicks per user per 10 s window, without the bounds.
SELECT user_name, count(*) AS cnt
FROM (SELECT DISTINCT * FROM pageviews) GROUP BY user_name, ts - ((ts % 10000) + 10000) % 10000
