-- Clicks of the user 'guest', matched exactly.
SELECT DISTINCT seq, user_name, url, ts, arrival_ts FROM pageviews WHERE user_name = 'guest'
