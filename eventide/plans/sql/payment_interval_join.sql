-- App payment and provider confirmation pairs of one order within [-5 s, +10 s].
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
      WHERE nf >= 4 AND regexp_full_match(ft, '[+-]?[0-9]+') AND TRY_CAST(ft AS BIGINT) IS NOT NULL)
SELECT x.seq AS app_seq, y.seq AS psp_seq, x.order_id, x.ts AS app_ts, y.ts AS psp_ts
FROM p x JOIN p y ON x.order_id = y.order_id AND x.side = 'app' AND y.side = 'psp'
 AND y.ts BETWEEN x.ts - 5000 AND x.ts + 10000
