SELECT time_key, record_id, masked_card, item_purchased, quantity, price, store_id,
       count(*) OVER (PARTITION BY time_key) - 1 AS replaced_count
FROM carded_records
WHERE above_threshold AND purchase_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY time_key ORDER BY arrived_at DESC, record_id DESC) = 1
