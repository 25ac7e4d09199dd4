WITH ordered AS (
    SELECT *, lag(msg_offset) OVER by_offset AS previous_offset,
           lag(arrived_at) OVER by_offset AS previous_arrival,
           count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS key_count
    FROM txn_messages
    WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT msg_partition, count(*) AS message_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (msg_offset - previous_offset > 1) AS gap_count,
       coalesce(sum(msg_offset - previous_offset - 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (arrived_at < previous_arrival) AS out_of_order_count,
       count(*) FILTER (msg_key IS NULL) AS null_key_count,
       max(key_count) AS top_key_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM ordered
GROUP BY ALL
