SELECT field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       field.key IN ('firstName', 'lastName', 'customerId', 'creditCardNumber', 'itemPurchased',
                     'department', 'employeeId', 'quantity', 'price', 'purchaseDate', 'zipCode',
                     'storeId') AS known,
       count(*) AS message_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM message_objects, json_each(doc) AS field
GROUP BY ALL
