SELECT output_name, msg_partition, msg_offset,
       CASE output_name WHEN 'purchases' THEN epoch_ms(purchase_date)::VARCHAR
                        WHEN 'security' THEN NULL ELSE msg_key END AS out_key,
       CASE WHEN output_name IN ('purchases', 'coffee', 'electronics') THEN masked_card END
           AS masked_card,
       CASE WHEN output_name = 'rewards' THEN reward_id END AS reward_id,
       CASE WHEN output_name IN ('patterns', 'rewards') THEN amount END AS amount
FROM delivered_messages
