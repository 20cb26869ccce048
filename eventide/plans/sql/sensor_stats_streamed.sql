-- Per sensor in arrival order: total, mean, sorted distinct levels and the
-- kept top-three list.
WITH r AS (SELECT DISTINCT seq, sensor_id, vc FROM gauge_readings WHERE vc IS NOT NULL),
h AS (SELECT seq, sensor_id, vc, list(vc) OVER w AS h, sum(vc::BIGINT) OVER w AS total, avg(vc::BIGINT) OVER w AS mean
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT seq, sensor_id, vc, total::BIGINT AS total, mean, list_sort(list_distinct(h)) AS levels,
       CASE WHEN len(h) <= 3 THEN h ELSE list_slice(list_sort(h), len(h) - 2, len(h)) END AS top3
FROM h
