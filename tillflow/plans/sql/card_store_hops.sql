WITH ordered AS (
    SELECT record_id, store_id, masked_card,
           regexp_replace(card_number, '[^0-9]', '', 'g') AS digits,
           lag(record_id) OVER card AS previous_record_id,
           lag(store_id) OVER card AS previous_store_id,
           epoch_us(purchase_date) - lag(epoch_us(purchase_date)) OVER card AS gap
    FROM carded_records
    WHERE purchase_date IS NOT NULL AND store_id IS NOT NULL AND length(digits) >= 13
    WINDOW card AS (PARTITION BY digits ORDER BY purchase_date, record_id)
)
SELECT record_id, store_id, previous_record_id, previous_store_id, gap // 1000 AS gap_ms,
       masked_card
FROM ordered
WHERE gap <= 600000000 AND store_id <> previous_store_id
