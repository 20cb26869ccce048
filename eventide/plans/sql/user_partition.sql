-- Partition 0 for the listed users, 1 for everyone else.
SELECT DISTINCT seq, user_name, CASE WHEN user_name IN ('guest') THEN 0 ELSE 1 END AS part FROM pageviews
