WITH ordered AS (
    SELECT record_id, amount, lag(record_id) OVER equal AS previous_record_id,
           epoch_us(purchase_date) - lag(epoch_us(purchase_date)) OVER equal AS gap
    FROM carded_records
    WHERE purchase_date IS NOT NULL
    WINDOW equal AS (
        PARTITION BY first_name, last_name, customer_id, card_number, item_purchased, department,
                     employee_id, quantity, replace(price::VARCHAR, '-nan', 'nan'),
                     zip_code, store_id
        ORDER BY purchase_date, record_id
    )
)
SELECT record_id, previous_record_id, gap // 1000 AS gap_ms,
       if(gap = 0, 'resent', 'rung_twice') AS kind, amount
FROM ordered
WHERE gap <= 60000000
