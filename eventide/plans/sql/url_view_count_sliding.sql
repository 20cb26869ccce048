-- Views per URL over 10 s windows sliding by 5 s: each click is in the window
-- starting at its 5 s floor and the one starting 5 s earlier.
WITH r AS (SELECT url, ts, ts - ((ts % 5000) + 5000) % 5000 AS s0 FROM (SELECT DISTINCT * FROM pageviews))
SELECT url, s AS stt, s + 10000 AS edt, count(*) AS cnt
FROM (SELECT url, s0 AS s FROM r UNION ALL SELECT url, s0 - 5000 FROM r) GROUP BY ALL
