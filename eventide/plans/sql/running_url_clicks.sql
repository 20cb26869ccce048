-- Each click with its URL's count so far.
WITH r AS (SELECT DISTINCT seq, user_name, url, ts FROM pageviews) SELECT seq, url, count(*) OVER (PARTITION BY url ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cnt FROM r
