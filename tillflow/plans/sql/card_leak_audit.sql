WITH texts AS (
    UNPIVOT (
        SELECT record_id, msg_key, first_name, last_name, customer_id, masked_card AS card_number,
               item_purchased, department, employee_id, zip_code, store_id
        FROM carded_records
    ) ON COLUMNS(* EXCLUDE (record_id)) INTO NAME field_name VALUE content
)
SELECT record_id, field_name,
       len(regexp_extract_all(content, '[0-9]([ -]?[0-9]){12,}'))::INTEGER AS leak_count
FROM texts
WHERE leak_count > 0
