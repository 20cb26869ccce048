-- Distinct wall-clock timers one second after each arrival, per user.
SELECT user_name, p + 1000 AS timer_ts, count(*) AS n FROM (SELECT DISTINCT seq, user_name, epoch_us(arrival_ts) // 1000 AS p FROM pageviews) GROUP BY ALL
