-- Per sensor and UTC day: readings, rise alerts and the highest level.
WITH r AS (SELECT DISTINCT seq, sensor_id, vc, ts, epoch_us(arrival_ts) // 1000 AS p FROM gauge_readings WHERE vc IS NOT NULL),
l AS (SELECT *, lag(vc) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_vc FROM r)
SELECT sensor_id, ts - ((ts % 86400000) + 86400000) % 86400000 AS day_start, count(*) AS readings,
       count(*) FILTER (WHERE prev_vc < vc) AS alerts, max(vc) AS max_vc
FROM l GROUP BY 1, 2
