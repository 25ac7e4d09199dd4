-- The purchase rows with a card, repeats included, and what is derived from each.
SELECT *,
       coalesce('xxxx-xxxx-xxxx-' || string_split(rtrim(card_number, '-'), '-')[4], 'xxxx')
           AS masked_card,
       coalesce(last_name, 'null') || ',' || coalesce(first_name, 'null') AS reward_id,
       price * quantity AS amount,
       if(isnan(amount), 0, trunc(least(greatest(amount, -2147483648), 2147483647)))::INTEGER
           AS points,
       if(isfinite(amount) AND amount > 0, amount, 0) AS sold,
       if(isfinite(amount) AND amount < 0, amount, 0) AS refunded,
       price > 5 AND NOT isnan(price) AS above_threshold,
       if(lower(department) IN ('coffee', 'electronics'), lower(department), NULL) AS branch,
       timezone('UTC', purchase_date) AS utc_date,
       floor(epoch_us(purchase_date) / 1000)::BIGINT AS time_key
FROM purchase_records
WHERE card_number IS NOT NULL
