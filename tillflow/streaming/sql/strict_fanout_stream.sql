SELECT output_name, msg_partition, msg_offset,
       CASE output_name WHEN 'purchases' THEN epoch_ms(purchase_date)::VARCHAR
                        WHEN 'security' THEN NULL ELSE msg_key END AS out_key,
       []::VARCHAR[] AS reasons
FROM delivered_messages
SEMI JOIN (FROM strict_verdicts WHERE len(reasons) = 0) USING (msg_partition, msg_offset)
UNION ALL
SELECT 'rejected', msg_partition, msg_offset, msg_key,
       if(len(reasons) > 0, reasons, ['null_credit_card'])
FROM strict_verdicts
WHERE len(reasons) > 0 OR card_number IS NULL
