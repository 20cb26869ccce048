-- Each reading with the kept list: arrival order up to three readings,
-- then the three largest so far in ascending order.
WITH r AS (SELECT DISTINCT seq, sensor_id, vc, ts, epoch_us(arrival_ts) // 1000 AS p FROM gauge_readings WHERE vc IS NOT NULL),
h AS (SELECT seq, sensor_id, vc, list(vc) OVER (PARTITION BY sensor_id ORDER BY seq
      ROWS UNBOUNDED PRECEDING) AS h FROM r)
SELECT seq, sensor_id, vc,
       CASE WHEN len(h) <= 3 THEN h ELSE list_slice(list_sort(h), len(h) - 2, len(h)) END AS top3
FROM h
