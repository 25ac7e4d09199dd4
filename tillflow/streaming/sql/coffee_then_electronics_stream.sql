SELECT e.record_id AS electronics_record_id, customer_id, c.record_id AS coffee_record_id,
       (epoch_us(e.purchase_date) - epoch_us(c.purchase_date)) // 1000 AS gap_ms
FROM carded_records e JOIN carded_records c USING (customer_id)
WHERE e.branch = 'electronics' AND c.branch = 'coffee'
  AND epoch_us(e.purchase_date) - epoch_us(c.purchase_date) BETWEEN 0 AND 1200000000
QUALIFY row_number()
        OVER (PARTITION BY e.record_id ORDER BY c.purchase_date DESC, c.record_id DESC) = 1
