SELECT msg_partition, msg_offset, msg_key, zip_code, item_purchased AS item, purchase_date, amount
FROM accepted_messages
