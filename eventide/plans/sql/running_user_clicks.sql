-- Each click with its user's count so far.
WITH r AS (SELECT DISTINCT seq, user_name, url, ts FROM pageviews) SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cnt FROM r
