-- Records per trimmed third field of the click lines.
WITH c AS (SELECT DISTINCT seq, value FROM click_lines WHERE value IS NOT NULL),
p AS (SELECT seq, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ','), ',') END AS parts FROM c)
SELECT regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS field, count(*) AS cnt
FROM p WHERE len(parts) >= 3 GROUP BY 1
