WITH readings AS (
    SELECT DISTINCT seq, translate(sensor_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS gauge, arrival_ts
    FROM gauge_readings
    WHERE sensor_id <> ''
), followed AS (
    SELECT *, lead(seq) OVER g AS back_seq, lead(arrival_ts) OVER g AS back_at
    FROM readings
    WINDOW g AS (PARTITION BY gauge ORDER BY seq)
)
SELECT seq AS last_seq, gauge, arrival_ts AS silent_since, back_seq, back_at
FROM followed
WHERE back_at IS NULL OR back_at > arrival_ts + INTERVAL 3 HOUR
