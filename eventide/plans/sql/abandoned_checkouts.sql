WITH pages AS (
    SELECT DISTINCT seq, user_name, url, arrival_ts, split_part(url, '?', 1) AS page
    FROM pageviews
    WHERE user_name IS NOT NULL AND split_part(url, '?', 1) IN ('/checkout', '/checkout/confirm')
), followed AS (
    SELECT *, lead(arrival_ts) OVER (PARTITION BY user_name ORDER BY seq) AS next_at FROM pages
)
SELECT seq, user_name, url, arrival_ts + INTERVAL 30 MINUTE AS due
FROM followed
WHERE page = '/checkout' AND (next_at IS NULL OR next_at > arrival_ts + INTERVAL 30 MINUTE)
