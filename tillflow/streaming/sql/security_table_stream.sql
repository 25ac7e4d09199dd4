SELECT msg_partition, msg_offset, purchase_date, employee_id, item_purchased
FROM delivered_messages
WHERE output_name = 'security'
