-- One row per output whose user list holds the click's user.
WITH r AS (SELECT DISTINCT seq, user_name FROM pageviews)
SELECT 'out1' AS output, seq, user_name FROM r WHERE user_name IN ('guest')
UNION ALL SELECT 'out2', seq, user_name FROM r WHERE user_name IN ('guest', 'GUEST', '')
