WITH delays AS (
    SELECT DISTINCT record_id, store_id,
           floor((epoch_us(arrived_at) - epoch_us(purchase_date)) / 1000)::BIGINT AS delay
    FROM purchase_records
    WHERE purchase_date IS NOT NULL
)
SELECT store_id, count(*) AS record_count,
       count(*) FILTER (delay < 0) AS ahead_count,
       count(*) FILTER (delay > 3600000) AS late_count,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_ms,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_ms,
       max(delay) AS max_delay_ms
FROM delays
GROUP BY store_id
