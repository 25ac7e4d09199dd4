SELECT store_id, date_form, count(*) AS message_count, max(arrived_at) AS last_seen,
       min(purchase_date) AS earliest_date, max(purchase_date) AS latest_date
FROM decoded_messages
WHERE status = 'ok'
GROUP BY ALL
