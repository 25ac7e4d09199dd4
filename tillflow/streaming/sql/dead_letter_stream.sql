SELECT msg_partition, msg_offset, msg_key,
       [if(status = 'ok', 'null_credit_card', status)] AS reasons, true AS blocks_all
FROM decoded_messages
WHERE card_number IS NULL
UNION ALL
SELECT msg_partition, msg_offset, msg_key, list_filter([
           if(department IS NULL, 'null_department', NULL),
           if(employee_id IS NULL, 'null_employee', NULL),
           if(purchase_date IS NULL AND (above_threshold OR employee_id = '50'),
              'null_purchase_date', NULL)
       ], lambda reason: reason IS NOT NULL) AS reasons, false
FROM accepted_messages
WHERE len(reasons) > 0
