-- The three most viewed URLs per event-time hour, ties by URL.
WITH c AS (SELECT ts - ((ts % 3600000) + 3600000) % 3600000 AS hour_start, url, count(*) AS cnt
           FROM (SELECT DISTINCT * FROM pageviews) WHERE url IS NOT NULL GROUP BY ALL)
SELECT hour_start, rk::INT AS rk, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY cnt DESC, url) AS rk FROM c)
WHERE rk <= 3
