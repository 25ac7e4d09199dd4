WITH records AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(purchase_date) > 86400000000 AS late
    FROM carded_records
    WHERE purchase_date IS NOT NULL AND branch IS NOT NULL
)
SELECT branch AS topic, timezone('UTC', date_trunc('hour', utc_date)) AS hour_start,
       count(*) FILTER (NOT late) AS purchase_count, count(*) FILTER (late) AS late_count,
       sum(if(late, 0, sold)) AS sold_amount, sum(if(late, 0, refunded)) AS refunded_amount
FROM records
GROUP BY ALL
