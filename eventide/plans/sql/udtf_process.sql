-- One row per non-empty URL path segment.
WITH r AS (SELECT DISTINCT seq, url FROM pageviews WHERE url IS NOT NULL),
s AS (SELECT seq, unnest(string_split(split_part(url, '?', 1), '/')) AS segment FROM r),
n AS (SELECT seq, segment FROM s WHERE segment <> '')
SELECT seq, row_number() OVER (PARTITION BY seq ORDER BY rowid)::INT AS pos, segment FROM (SELECT *, row_number() OVER () AS rowid FROM n)
