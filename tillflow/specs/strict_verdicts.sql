-- Each decoded message with the reasons for which the strict policy rejects it.
WITH checked AS (
    SELECT *,
           ['firstName', 'lastName', 'customerId', 'creditCardNumber', 'itemPurchased',
            'department', 'employeeId', 'zipCode', 'storeId'] AS text_names,
           text_names || ['quantity', 'price', 'purchaseDate'] AS known_names,
           list_sort(list_distinct(list_filter(
               coalesce(json_keys(doc), []), lambda name: NOT list_contains(known_names, name)
           ))) AS unknown_fields,
           list_filter(text_names, lambda name: json_type(doc, name) IN ('OBJECT', 'ARRAY'))
               AS nested
    FROM decoded_messages
), judged AS (
    SELECT *, list_filter([
        nullif(status, 'ok'),
        if(date_form = 'english', 'english_date', NULL),
        if(len(nested) > 0, 'nested_value', NULL),
        if(len(unknown_fields) > 0, 'unknown_field', NULL)
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM checked
)
SELECT * FROM judged
