-- App lines (3 fields) and provider lines (4 fields), trimmed, with a 64-bit time last.
WITH a AS (SELECT DISTINCT seq, value FROM app_pay_lines WHERE value IS NOT NULL),
b AS (SELECT DISTINCT seq, value FROM psp_pay_lines WHERE value IS NOT NULL),
pa AS (SELECT seq, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS parts FROM a), pb AS (SELECT seq, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS parts FROM b),
fa AS (SELECT seq, len(parts) AS nf, regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2, regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3 FROM pa),
fb AS (SELECT seq, len(parts) AS nf, regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2, regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3, regexp_replace(parts[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4 FROM pb)
SELECT seq, 'app' AS side, f1 AS order_id, f2 AS event_type, NULL::VARCHAR AS provider, CAST(f3 AS BIGINT) AS ts
FROM fa WHERE nf >= 3 AND regexp_full_match(f3, '[+-]?[0-9]+') AND TRY_CAST(f3 AS BIGINT) IS NOT NULL
UNION ALL
SELECT seq, 'psp', f1, f2, f3, CAST(f4 AS BIGINT)
FROM fb WHERE nf >= 4 AND regexp_full_match(f4, '[+-]?[0-9]+') AND TRY_CAST(f4 AS BIGINT) IS NOT NULL
