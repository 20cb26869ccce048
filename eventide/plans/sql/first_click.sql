-- The earliest click per user by event time, then by arrival.
SELECT user_name, seq, url, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY ts, seq) AS rn FROM (SELECT DISTINCT * FROM pageviews))
WHERE rn = 1
