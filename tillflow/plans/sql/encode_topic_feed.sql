WITH encoded AS (
    SELECT *, hex(msg_key) AS key_hex,
           if(isfinite(price), price_text, '"' || price_text || '"') AS price_json,
           if(isfinite(amount), amount_text, '"' || amount_text || '"') AS amount_json,
           json_object('firstName', first_name, 'lastName', last_name, 'customerId', customer_id,
                       'creditCardNumber', masked_card, 'itemPurchased', item_purchased,
                       'department', department, 'employeeId', employee_id,
                       'quantity', quantity)::VARCHAR AS head,
           json_object('purchaseDate', time_key, 'zipCode', zip_code,
                       'storeId', store_id)::VARCHAR AS tail,
           head[:-2] || ',"price":' || price_json || ',' || tail[2:] AS purchase
    FROM printed_rows
)
SELECT record_id, 'patterns' AS topic, key_hex,
       (json_object('zipCode', zip_code, 'item', item_purchased, 'date', time_key)::VARCHAR)[:-2]
       || ',"amount":' || amount_json || '}' AS payload
FROM encoded
UNION ALL
SELECT record_id, 'rewards', key_hex,
       printf('{"customerId":%s,"purchaseTotal":%s,'
              || '"totalRewardPoints":%d,"currentRewardPoints":%d}',
              to_json(reward_id)::VARCHAR, amount_json, points, points)
FROM encoded
UNION ALL
SELECT record_id, 'purchases', lpad(hex(time_key), 16, '0'), purchase
FROM encoded WHERE above_threshold AND purchase_date IS NOT NULL
UNION ALL
SELECT record_id, branch, key_hex, purchase FROM encoded WHERE branch IS NOT NULL
