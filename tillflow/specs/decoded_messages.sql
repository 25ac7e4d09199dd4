-- Each message with its status and, if it is well-formed, its typed purchase.
WITH sent AS (
    SELECT *,
           nullif(doc ->> 'quantity', '') AS quantity_text,
           nullif(doc ->> 'price', '') AS price_text,
           nullif(doc ->> 'purchaseDate', '') AS date_text,
           '-?\d+(\.\d+)?([eE][+-]?\d+)?' AS number
    FROM message_objects
), typed AS (
    SELECT *,
           CASE WHEN quantity_text IS NULL THEN 0
                WHEN regexp_full_match(quantity_text, number)
                THEN try_cast(trunc(try_cast(quantity_text AS DOUBLE)) AS INTEGER) END AS quantity,
           CASE WHEN price_text IS NULL THEN 0::DOUBLE
                WHEN regexp_full_match(price_text, number || '|NaN|-?Infinity')
                THEN try_cast(price_text AS DOUBLE) END AS price,
           CASE WHEN date_text IS NULL THEN 'none'
                WHEN regexp_full_match(date_text, '-?\d+') THEN 'epoch'
                WHEN regexp_full_match(
                    date_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,3})?(Z|[+-]\d\d:\d\d)?'
                ) THEN 'iso'
                ELSE 'english' END AS date_form,
           CASE date_form
                WHEN 'epoch' THEN try(make_timestamptz(date_text::BIGINT * 1000))
                WHEN 'iso' THEN try_cast(
                    date_text || if(regexp_matches(date_text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
                    AS TIMESTAMPTZ)
                WHEN 'english'
                THEN timezone('UTC', try_strptime(date_text, '%b %d, %Y %I:%M:%S %p'))
           END AS purchase_date
    FROM sent
), judged AS (
    SELECT *,
           CASE WHEN msg_value IS NULL THEN 'null_value'
                WHEN doc IS NULL OR quantity IS NULL OR price IS NULL
                     OR (purchase_date IS NULL AND date_text IS NOT NULL) THEN 'malformed_json'
                ELSE 'ok' END AS status
    FROM typed
)
SELECT msg_partition, msg_offset, arrived_at, msg_key, status, doc, date_form,
       doc ->> 'firstName' AS first_name, doc ->> 'lastName' AS last_name,
       doc ->> 'customerId' AS customer_id, doc ->> 'creditCardNumber' AS card_number,
       doc ->> 'itemPurchased' AS item_purchased, doc ->> 'department' AS department,
       doc ->> 'employeeId' AS employee_id, quantity, price, purchase_date,
       doc ->> 'zipCode' AS zip_code, doc ->> 'storeId' AS store_id
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT msg_partition, msg_offset, arrived_at, msg_key, status FROM judged WHERE status <> 'ok'
