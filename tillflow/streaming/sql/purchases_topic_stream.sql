SELECT msg_partition, msg_offset, epoch_ms(purchase_date) AS time_key,
       lpad(hex(time_key), 16, '0') AS key_hex, first_name, last_name, customer_id, masked_card,
       item_purchased, department, employee_id, quantity, price, purchase_date, zip_code, store_id
FROM delivered_messages
WHERE output_name = 'purchases'
