SELECT record_id,
       CASE WHEN amount < 0 THEN 'refund' WHEN amount >= 100 THEN 'premium' ELSE 'regular' END
           AS tier,
       store_id AS key, nfc_normalize(item_purchased) AS item, masked_card, amount
FROM carded_rows
WHERE isfinite(amount) AND amount <> 0
