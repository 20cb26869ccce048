-- At every 100th click of a user: the count and latest event time so far.
WITH r AS (SELECT DISTINCT seq, user_name, ts FROM pageviews),
c AS (SELECT *, count(*) OVER w AS cnt, max(ts) OVER w AS max_ts FROM r
      WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT user_name, seq AS fired_seq, cnt, max_ts FROM c WHERE cnt % 100 = 0
