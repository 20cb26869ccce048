-- Per user, complete consecutive groups of five clicks.
WITH r AS (SELECT DISTINCT seq, user_name, url, ts FROM pageviews), n AS (SELECT *, (row_number() OVER (PARTITION BY user_name ORDER BY seq) + 4) // 5 AS g FROM r)
SELECT user_name, g, min(seq) AS first_seq, max(seq) AS last_seq, min(ts) AS first_ts, max(ts) AS last_ts
FROM n GROUP BY user_name, g HAVING count(*) = 5
