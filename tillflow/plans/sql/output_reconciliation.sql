SELECT msg_partition, count(*) AS message_count,
       count(*) FILTER (m.status = 'null_value') AS null_count,
       count(*) FILTER (m.status = 'malformed_json') AS malformed_count,
       count(*) FILTER (m.status = 'ok' AND m.card_number IS NULL) AS cardless_count,
       count(a.status) AS accepted_count,
       count(*) FILTER (above_threshold AND a.purchase_date IS NOT NULL) AS purchases_count,
       count(*) FILTER (above_threshold AND a.purchase_date IS NULL) AS undated_count,
       count(*) FILTER (NOT above_threshold) AS low_price_count,
       count(*) FILTER (branch = 'coffee') AS coffee_count,
       count(*) FILTER (branch = 'electronics') AS electronics_count,
       count(a.status) FILTER (branch IS NULL) AS unrouted_count,
       count(*) FILTER (a.employee_id = '50' AND a.purchase_date IS NOT NULL) AS security_count
FROM decoded_messages m LEFT JOIN accepted_messages a USING (msg_partition, msg_offset)
GROUP BY ALL
