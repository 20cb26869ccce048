WITH readings AS (
    SELECT DISTINCT seq, sensor_id, vc FROM gauge_readings WHERE vc IS NOT NULL
), limits AS (
    SELECT DISTINCT seq AS ctl, coalesce(try_cast(value AS INT), 10) AS lim
    FROM control_lines
    WHERE channel = 'limit'
      AND (value IS NULL OR (regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INT) IS NOT NULL))
), checked AS (
    SELECT r.*, abs(coalesce(lim, 10)::BIGINT - vc) < coalesce(lim, 10) AS passed
    FROM readings r ASOF LEFT JOIN limits l ON r.seq > l.ctl
), counted AS (
    SELECT *, count(*) FILTER (passed) OVER (PARTITION BY sensor_id ORDER BY seq) AS passes,
           count(*) FILTER (passed) OVER (PARTITION BY sensor_id) AS all_passes
    FROM checked
)
SELECT sensor_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS readings,
       min(vc) AS min_vc, max(vc) AS max_vc, passes < any_value(all_passes) AS ended
FROM counted
WHERE NOT passed
GROUP BY sensor_id, passes
