-- Rise alerts whose previous reading arrived less than 5 s earlier.
WITH r AS (SELECT DISTINCT seq, sensor_id, vc, ts, epoch_us(arrival_ts) // 1000 AS p FROM gauge_readings WHERE vc IS NOT NULL),
l AS (SELECT *, lag(vc) OVER w AS prev_vc, lag(p) OVER w AS prev_p FROM r
      WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
SELECT seq, sensor_id, vc, prev_vc FROM l WHERE prev_vc < vc AND p - prev_p < 5000
