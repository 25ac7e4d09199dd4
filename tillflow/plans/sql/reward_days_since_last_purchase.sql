WITH checkouts AS (
    SELECT reward_id, purchase_date,
           lag(purchase_date) OVER (PARTITION BY reward_id ORDER BY purchase_date) AS previous
    FROM (SELECT DISTINCT reward_id, purchase_date FROM carded_records)
    WHERE purchase_date IS NOT NULL
)
SELECT record_id, reward_id, purchase_date, previous AS previous_purchase_date,
       coalesce((epoch_us(purchase_date) - epoch_us(previous)) // 86400000000, 0)::INTEGER
           AS days_from_last_purchase
FROM carded_records LEFT JOIN checkouts USING (reward_id, purchase_date)
