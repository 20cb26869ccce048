-- One row per click record.
SELECT seq, user_name, url, ts FROM (SELECT DISTINCT seq, user_name, url, ts, arrival_ts FROM pageviews)
