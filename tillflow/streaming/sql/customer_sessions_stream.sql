WITH gaps AS (
    SELECT *, epoch_us(purchase_date) - lag(epoch_us(purchase_date))
              OVER (PARTITION BY customer_id ORDER BY purchase_date) AS gap
    FROM carded_records
    WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000)
              OVER (PARTITION BY customer_id ORDER BY purchase_date) AS trip
    FROM gaps
)
SELECT customer_id, min(purchase_date) AS session_start, max(purchase_date) AS session_end,
       count(*) AS purchase_count, sum(points)::BIGINT AS points
FROM numbered
GROUP BY customer_id, trip
