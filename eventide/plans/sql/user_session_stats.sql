-- Per user: session count, clicks, longest session span and clicks per session.
WITH r AS (SELECT user_name, ts, seq FROM (SELECT DISTINCT * FROM pageviews)),
f AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) <= 8000
                     THEN 0 ELSE 1 END AS new FROM r),
g AS (SELECT *, sum(new) OVER (PARTITION BY user_name ORDER BY ts, seq
                               ROWS UNBOUNDED PRECEDING) AS sid FROM f),
s AS (SELECT user_name, min(ts) AS stt, max(ts) + 8000 AS edt, count(*) AS cnt FROM g GROUP BY user_name, sid)
SELECT user_name, count(*) AS sessions, sum(cnt)::BIGINT AS clicks, max(edt - stt) AS longest_ms,
       sum(cnt)::DOUBLE / count(*) AS avg_clicks
FROM s GROUP BY user_name
