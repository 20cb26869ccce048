-- Every click of the table and of the parsed topic as JSON.
WITH c AS (SELECT DISTINCT seq, value FROM click_lines WHERE value IS NOT NULL),
p AS (SELECT seq, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ','), ',') END AS parts FROM c),
f AS (SELECT seq, len(parts) AS nf, regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
             regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
             regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3 FROM p),
b AS (SELECT seq, f1 AS user_name, f2 AS url, CAST(f3 AS BIGINT) AS ts FROM f
      WHERE nf >= 3 AND regexp_full_match(f3, '[+-]?[0-9]+') AND TRY_CAST(f3 AS BIGINT) IS NOT NULL),
a AS (SELECT DISTINCT seq, user_name, url, ts FROM pageviews),
u AS (SELECT * FROM a UNION ALL SELECT * FROM b)
SELECT seq, '{' || concat_ws(',', CASE WHEN ts IS NOT NULL THEN '"ts":' || ts END, CASE WHEN url IS NOT NULL THEN '"url":' || to_json(url) END, CASE WHEN user_name IS NOT NULL THEN '"user":' || to_json(user_name) END) || '}' AS json FROM u
