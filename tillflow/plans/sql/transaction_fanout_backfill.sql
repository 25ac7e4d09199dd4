WITH stored AS (
    SELECT output_name, arrived_at FROM delivered_messages
    UNION ALL
    SELECT 'rejected', arrived_at FROM decoded_messages WHERE card_number IS NULL
)
SELECT output_name, timezone('UTC', arrived_at)::DATE AS arrival_day, count(*) AS row_count,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM stored
GROUP BY ALL
