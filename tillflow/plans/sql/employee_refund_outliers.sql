WITH cashiers AS (
    SELECT store_id, employee_id, count(DISTINCT record_id) AS record_count,
           count(DISTINCT record_id) FILTER (quantity < 0) AS refund_count
    FROM purchase_records
    WHERE store_id IS NOT NULL AND employee_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, sum(record_count) OVER (PARTITION BY store_id) - record_count AS peer_records,
           sum(refund_count) OVER (PARTITION BY store_id) - refund_count AS peer_refunds
    FROM cashiers
)
SELECT store_id, employee_id, record_count, refund_count,
       refund_count / record_count AS refund_rate,
       peer_refunds / nullif(peer_records, 0) AS peer_rate,
       refund_count >= 3
           AND refund_count * peer_records > 3 * peer_refunds * record_count AS flagged
FROM compared
