-- Clicks with a user, mapped to the URL path before any query string.
SELECT DISTINCT seq, user_name, split_part(url, '?', 1) AS path FROM pageviews WHERE user_name IS NOT NULL
