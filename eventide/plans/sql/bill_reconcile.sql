-- One-to-one matching by runs of alternating sides: even run positions match
-- the record before them.
WITH a AS (SELECT DISTINCT seq, value FROM app_pay_lines WHERE value IS NOT NULL),
b AS (SELECT DISTINCT seq, value FROM psp_pay_lines WHERE value IS NOT NULL),
pa AS (SELECT seq, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS parts FROM a),
pb AS (SELECT seq, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS parts FROM b),
fa AS (SELECT seq, len(parts) AS nf, regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
              regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ft FROM pa),
fb AS (SELECT seq, len(parts) AS nf, regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
              regexp_replace(parts[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ft FROM pb),
p AS (SELECT seq, 'app' AS side, f1 AS order_id, CAST(ft AS BIGINT) AS ts FROM fa
      WHERE nf >= 3 AND regexp_full_match(ft, '[+-]?[0-9]+') AND TRY_CAST(ft AS BIGINT) IS NOT NULL
      UNION ALL
      SELECT seq, 'psp', f1, CAST(ft AS BIGINT) FROM fb
      WHERE nf >= 4 AND regexp_full_match(ft, '[+-]?[0-9]+') AND TRY_CAST(ft AS BIGINT) IS NOT NULL),
l AS (SELECT *, lag(side) OVER w AS prev_side, lag(seq) OVER w AS prev_seq,
             row_number() OVER w AS n FROM p WINDOW w AS (PARTITION BY order_id ORDER BY seq)),
s AS (SELECT *, max(CASE WHEN prev_side IS NULL OR prev_side = side THEN n END)
               OVER (PARTITION BY order_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS rs FROM l)
SELECT order_id, CASE WHEN side = 'app' THEN seq ELSE prev_seq END AS app_seq,
       CASE WHEN side = 'psp' THEN seq ELSE prev_seq END AS psp_seq, prev_side AS first_side
FROM s WHERE (n - rs + 1) % 2 = 0
