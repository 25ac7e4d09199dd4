WITH shares AS (
    SELECT reward_id, customer_id, count(*) AS purchase_count, sum(points)::BIGINT AS points
    FROM carded_records
    WHERE customer_id <> ''
    GROUP BY ALL
)
SELECT *, count(*) OVER account AS account_customers,
       (sum(points) OVER account)::BIGINT AS account_points
FROM shares
WINDOW account AS (PARTITION BY reward_id)
QUALIFY account_customers > 1
