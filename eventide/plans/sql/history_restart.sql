-- Each app payment line with its order's lines so far.
WITH r AS (SELECT DISTINCT seq, value, regexp_replace(split_part(value, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS order_id
           FROM app_pay_lines WHERE value IS NOT NULL)
SELECT seq, order_id, list(value) OVER (PARTITION BY order_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS history FROM r
