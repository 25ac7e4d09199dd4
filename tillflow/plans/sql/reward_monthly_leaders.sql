WITH totals AS (
    SELECT date_trunc('month', utc_date)::DATE AS month_start, reward_id,
           sum(points)::BIGINT AS points, count(*) AS purchase_count
    FROM carded_records
    WHERE purchase_date IS NOT NULL
    GROUP BY ALL
)
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY points DESC, reward_id))::INTEGER
           AS place,
       reward_id, points, purchase_count
FROM totals
QUALIFY place <= 10
