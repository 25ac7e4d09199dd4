WITH counts AS (
    SELECT zip_code, item_purchased AS item, count(*) AS n
    FROM carded_records
    WHERE zip_code IS NOT NULL AND item_purchased IS NOT NULL AND quantity > 0
    GROUP BY ALL
)
SELECT zip_code,
       (row_number() OVER (PARTITION BY zip_code ORDER BY n DESC, item))::INTEGER AS place,
       item, n AS purchase_count, n / sum(n) OVER (PARTITION BY zip_code) AS zip_share,
       zip_share / (sum(n) OVER (PARTITION BY item) / sum(n) OVER ()) AS lift
FROM counts
QUALIFY place <= 5
