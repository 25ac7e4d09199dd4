WITH priced AS (
    SELECT *, date_trunc('month', utc_date) AS month
    FROM carded_records
    WHERE purchase_date IS NOT NULL AND item_purchased IS NOT NULL AND isfinite(price) AND price > 0
), usual AS (
    SELECT item_purchased, month, count(*) AS peers,
           list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price
    FROM priced
    WHERE employee_id IS DISTINCT FROM '50'
    GROUP BY item_purchased, month
)
SELECT record_id, item_purchased, price, coalesce(peers, 0) AS peer_count, usual_price,
       price / usual_price AS price_ratio
FROM priced LEFT JOIN usual USING (item_purchased, month)
WHERE employee_id = '50'
