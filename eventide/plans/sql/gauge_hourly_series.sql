WITH readings AS (
    SELECT DISTINCT seq, sensor_id, vc, ts FROM gauge_readings WHERE vc BETWEEN 0 AND 400
), held AS (
    SELECT *, least(coalesce(lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq), ts + 86400000), ts + 86400000) AS until
    FROM readings
), cut AS (
    SELECT sensor_id, vc, ts, until,
           unnest(range((ts - ((ts % 3600000) + 3600000) % 3600000)::BIGINT, until::BIGINT, 3600000)) AS hour_start
    FROM held
    WHERE until > ts
), parts AS (
    SELECT *, least(until, hour_start + 3600000) - greatest(ts, hour_start) AS ms FROM cut
), counts AS (
    SELECT sensor_id, ts - ((ts % 3600000) + 3600000) % 3600000 AS hour_start, count(*) AS readings
    FROM readings GROUP BY ALL
), hours AS (
    SELECT sensor_id, hour_start, sum(ms * vc)::DOUBLE / sum(ms)::DOUBLE AS level, sum(ms)::BIGINT AS covered_ms
    FROM parts GROUP BY ALL
)
SELECT h.sensor_id, h.hour_start, level, covered_ms, coalesce(readings, 0) AS readings
FROM hours h LEFT JOIN counts c ON h.sensor_id IS NOT DISTINCT FROM c.sensor_id AND h.hour_start = c.hour_start
