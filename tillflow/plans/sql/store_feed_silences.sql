WITH arrivals AS (
    SELECT store_id, arrived_at AS silent_from,
           lead(arrived_at) OVER (PARTITION BY store_id ORDER BY arrived_at) AS silent_until,
           max(arrived_at) OVER () AS newest
    FROM purchase_records
    WHERE store_id IS NOT NULL
)
SELECT store_id, silent_from, silent_until,
       (epoch_us(coalesce(silent_until, newest)) - epoch_us(silent_from)) / 3.6e9 AS silent_hours
FROM arrivals
WHERE silent_hours > 24
