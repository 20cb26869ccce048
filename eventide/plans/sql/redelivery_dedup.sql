-- One row per arrival position.
SELECT DISTINCT * FROM pageviews
