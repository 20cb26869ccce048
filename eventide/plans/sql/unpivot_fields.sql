-- Each click as user, URL and time, each followed by a space.
WITH r AS (SELECT DISTINCT seq, user_name, url, ts FROM pageviews)
SELECT seq, 1 AS pos, coalesce(user_name, 'null') || ' ' AS field FROM r
UNION ALL SELECT seq, 2, coalesce(url, 'null') || ' ' FROM r
UNION ALL SELECT seq, 3, coalesce(ts::VARCHAR, 'null') || ' ' FROM r
