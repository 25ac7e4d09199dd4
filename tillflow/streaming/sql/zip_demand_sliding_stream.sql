WITH windows AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, utc_date) - to_hours(unnest([0, 6, 12, 18])) AS start
    FROM carded_records
    WHERE purchase_date IS NOT NULL
)
SELECT zip_code, timezone('UTC', start) AS window_start, count(*) AS purchase_count,
       sum(sold) AS sold_amount, sum(refunded) AS refunded_amount
FROM windows
GROUP BY ALL
