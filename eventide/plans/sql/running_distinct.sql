-- Each reading with the sorted distinct levels of its sensor so far.
WITH r AS (SELECT DISTINCT seq, sensor_id, vc, ts, epoch_us(arrival_ts) // 1000 AS p FROM gauge_readings WHERE vc IS NOT NULL)
SELECT seq, sensor_id, vc, list_sort(list_distinct(list(vc) OVER (PARTITION BY sensor_id ORDER BY seq
       ROWS UNBOUNDED PRECEDING))) AS levels FROM r
