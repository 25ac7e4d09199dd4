WITH halted AS (
    SELECT *, min(msg_offset) FILTER (status = 'malformed_json')
              OVER (PARTITION BY msg_partition) AS stop_offset,
           coalesce(msg_offset >= stop_offset, false) AS held
    FROM decoded_messages
)
SELECT msg_partition, stop_offset,
       count(*) FILTER (status = 'ok' AND NOT held) AS decoded_count,
       count(*) FILTER (status = 'null_value' AND NOT held) AS null_count,
       count(*) FILTER (held) AS held_count,
       count(*) FILTER (status = 'malformed_json') AS malformed_count
FROM halted
GROUP BY ALL
