SELECT record_id, time_key, first_name, last_name, customer_id, masked_card, item_purchased,
       department, employee_id, quantity, price, purchase_date, zip_code, store_id
FROM carded_rows
WHERE above_threshold AND purchase_date IS NOT NULL
