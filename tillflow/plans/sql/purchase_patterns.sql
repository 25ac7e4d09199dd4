SELECT record_id, msg_key, zip_code, item_purchased AS item, purchase_date, amount FROM carded_rows
