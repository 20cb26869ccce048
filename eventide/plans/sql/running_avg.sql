-- Each reading with its sensor's mean so far.
WITH r AS (SELECT DISTINCT seq, sensor_id, vc, ts, epoch_us(arrival_ts) // 1000 AS p FROM gauge_readings WHERE vc IS NOT NULL)
SELECT seq, sensor_id, vc, avg(vc::BIGINT) OVER (PARTITION BY sensor_id ORDER BY seq
       ROWS UNBOUNDED PRECEDING) AS mean FROM r
