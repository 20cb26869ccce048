WITH lines AS (
    SELECT DISTINCT seq, value,
           CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j,
           CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ','), ',') END AS parts
    FROM click_lines
), fields AS (
    SELECT *, coalesce(json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') AND try_cast(j->>'$.ts' AS BIGINT) IS NOT NULL
                       AND coalesce(json_type(j, '$.user'), 'NULL') IN ('NULL', 'VARCHAR')
                       AND coalesce(json_type(j, '$.url'), 'NULL') IN ('NULL', 'VARCHAR'), false) AS is_json,
           list_transform(parts, lambda p: regexp_replace(p, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
    FROM lines
), clicks AS (
    SELECT DISTINCT seq, 'table' AS source, user_name, url, ts FROM pageviews
    UNION ALL
    SELECT seq, 'json', j->>'$.user', j->>'$.url', (j->>'$.ts')::BIGINT FROM fields WHERE is_json
    UNION ALL
    SELECT seq, 'line', f[1], f[2], f[3]::BIGINT FROM fields
    WHERE NOT is_json AND len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL
)
SELECT *, (ts - ((ts % 86400000) + 86400000) % 86400000) // 86400000 AS day FROM clicks
