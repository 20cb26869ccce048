-- Each reading with the latest earlier limit (null control = 10, non-int
-- controls ignored, none = 10) and whether abs(limit - level) < limit.
WITH r AS (SELECT DISTINCT seq, sensor_id, vc FROM gauge_readings WHERE vc IS NOT NULL),
c AS (SELECT DISTINCT seq, coalesce(TRY_CAST(value AS INT), 10) AS lim FROM control_lines
      WHERE channel = 'limit' AND (value IS NULL OR (regexp_full_match(value, '[+-]?[0-9]+')
                                   AND TRY_CAST(value AS INT) IS NOT NULL))),
j AS (SELECT r.*, (SELECT c.lim FROM c WHERE c.seq < r.seq ORDER BY c.seq DESC LIMIT 1) AS l FROM r)
SELECT seq, sensor_id, vc, coalesce(l, 10) AS lim, abs(coalesce(l, 10)::BIGINT - vc) < coalesce(l, 10) AS passed FROM j
