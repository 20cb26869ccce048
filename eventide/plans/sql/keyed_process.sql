-- Readings strictly above the same sensor's previous reading, in arrival order.
WITH r AS (SELECT DISTINCT seq, sensor_id, vc, ts, epoch_us(arrival_ts) // 1000 AS p FROM gauge_readings WHERE vc IS NOT NULL),
l AS (SELECT *, lag(vc) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_vc FROM r)
SELECT seq, sensor_id, vc, prev_vc FROM l WHERE prev_vc < vc
