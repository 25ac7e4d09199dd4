SELECT reward_id, count(*) AS purchase_count, sum(points)::BIGINT AS total_points,
       min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase
FROM carded_records
GROUP BY ALL
