-- Untrimmed reading lines that parse strictly, alerting on a rise over the
-- same id's previous valid reading.
WITH g AS (SELECT DISTINCT seq, value FROM gauge_lines WHERE value IS NOT NULL),
p AS (SELECT seq, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ','), ',') END AS parts FROM g),
r AS (SELECT seq, parts[1] AS id, CAST(parts[2] AS INT) AS vc FROM p
      WHERE len(parts) >= 3 AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS INT) IS NOT NULL
        AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS BIGINT) IS NOT NULL),
l AS (SELECT *, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM r)
SELECT seq, id, vc, prev_vc FROM l WHERE prev_vc < vc
