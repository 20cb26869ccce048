-- Per user, at every 3rd click: the last five clicks.
WITH r AS (SELECT DISTINCT seq, user_name, url, ts FROM pageviews), n AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS n FROM r),
f AS (SELECT user_name, n FROM n WHERE n % 3 = 0)
SELECT f.user_name, f.n, min(x.seq) AS first_seq, max(x.seq) AS last_seq, count(*) AS cnt
FROM f JOIN n x ON x.user_name IS NOT DISTINCT FROM f.user_name AND x.n BETWEEN f.n - 4 AND f.n
GROUP BY f.user_name, f.n
