-- Every click as a JSON value: keys ts, url, user; null-valued keys left out.
SELECT seq, '{' || concat_ws(',', CASE WHEN ts IS NOT NULL THEN '"ts":' || ts END, CASE WHEN url IS NOT NULL THEN '"url":' || to_json(url) END, CASE WHEN user_name IS NOT NULL THEN '"user":' || to_json(user_name) END) || '}' AS value FROM (SELECT DISTINCT seq, user_name, url, ts, arrival_ts FROM pageviews)
