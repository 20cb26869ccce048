-- At every 5th click overall: the last ten clicks and their distinct users.
WITH r AS (SELECT DISTINCT seq, user_name, url, ts FROM pageviews), n AS (SELECT *, row_number() OVER (ORDER BY seq) AS n FROM r),
f AS (SELECT n FROM n WHERE n % 5 = 0)
SELECT f.n, min(x.seq) AS first_seq, max(x.seq) AS last_seq, count(*) AS cnt,
       count(DISTINCT coalesce(x.user_name, chr(0) || 'null')) AS users
FROM f JOIN n x ON x.n BETWEEN f.n - 9 AND f.n GROUP BY f.n
