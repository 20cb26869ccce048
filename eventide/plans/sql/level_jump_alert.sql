-- Readings more than 10 away from the sensor's previous reading.
WITH r AS (SELECT DISTINCT seq, sensor_id, vc, ts, epoch_us(arrival_ts) // 1000 AS p FROM gauge_readings WHERE vc IS NOT NULL),
l AS (SELECT *, lag(vc) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_vc FROM r)
SELECT seq, sensor_id, vc, prev_vc, vc - prev_vc AS delta FROM l WHERE abs(vc - prev_vc) > 10
