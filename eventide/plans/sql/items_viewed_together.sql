WITH views AS (
    SELECT DISTINCT user_name, regexp_extract(url, '^/item/([0-9]+)(\?|$)', 1) AS item
    FROM pageviews
    WHERE user_name IS NOT NULL AND regexp_matches(url, '^/item/[0-9]+(\?|$)')
), common AS (
    SELECT a.item, b.item AS other, count(*) AS common
    FROM views a JOIN views b ON a.user_name = b.user_name AND a.item <> b.item
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY item ORDER BY common DESC, other) AS rk FROM common
)
SELECT item, rk, other, common FROM ranked WHERE rk <= 10
