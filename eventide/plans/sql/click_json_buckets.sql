-- Every click's JSON line under its UTC arrival minute.
SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H-%M') AS bucket, '{' || concat_ws(',', CASE WHEN ts IS NOT NULL THEN '"ts":' || ts END, CASE WHEN url IS NOT NULL THEN '"url":' || to_json(url) END, CASE WHEN user_name IS NOT NULL THEN '"user":' || to_json(user_name) END) || '}' AS line FROM (SELECT DISTINCT seq, user_name, url, ts, arrival_ts FROM pageviews)
