-- Click lines split on ',' (trailing empty fields dropped), fields trimmed of
-- characters up to U+0020, kept when field 3 is a 64-bit integer.
WITH r AS (SELECT DISTINCT seq, value FROM click_lines WHERE value IS NOT NULL),
p AS (SELECT seq, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS parts FROM r),
f AS (SELECT seq, len(parts) AS nf, regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2, regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3 FROM p)
SELECT seq, f1 AS user_name, f2 AS url, CAST(f3 AS BIGINT) AS ts FROM f
WHERE nf >= 3 AND regexp_full_match(f3, '[+-]?[0-9]+') AND TRY_CAST(f3 AS BIGINT) IS NOT NULL
