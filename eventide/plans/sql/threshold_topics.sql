-- Parsed reading lines with the latest earlier limit and the pass check.
WITH g AS (SELECT DISTINCT seq, value FROM gauge_lines WHERE value IS NOT NULL),
p AS (SELECT seq, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ','), ',') END AS parts FROM g),
f AS (SELECT seq, len(parts) AS nf, regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
             regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
             regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3 FROM p),
r AS (SELECT seq, f1 AS id, CAST(f2 AS INT) AS vc, CAST(f3 AS BIGINT) AS ts FROM f
      WHERE nf >= 3 AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS INT) IS NOT NULL
        AND regexp_full_match(f3, '[+-]?[0-9]+') AND TRY_CAST(f3 AS BIGINT) IS NOT NULL),
c AS (SELECT DISTINCT seq, coalesce(TRY_CAST(value AS INT), 10) AS lim FROM control_lines
      WHERE channel = 'limit' AND (value IS NULL OR (regexp_full_match(value, '[+-]?[0-9]+')
                                   AND TRY_CAST(value AS INT) IS NOT NULL))),
j AS (SELECT r.*, (SELECT c.lim FROM c WHERE c.seq < r.seq ORDER BY c.seq DESC LIMIT 1) AS l FROM r)
SELECT seq, id, vc, ts, coalesce(l, 10) AS lim, abs(coalesce(l, 10)::BIGINT - vc) < coalesce(l, 10) AS passed FROM j
