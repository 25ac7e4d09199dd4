-- The well-formed messages with a card, and what is derived from each.
SELECT *,
       coalesce('xxxx-xxxx-xxxx-' || string_split(rtrim(card_number, '-'), '-')[4], 'xxxx')
           AS masked_card,
       coalesce(last_name, 'null') || ',' || coalesce(first_name, 'null') AS reward_id,
       price * quantity AS amount,
       if(isnan(amount), 0, trunc(least(greatest(amount, -2147483648), 2147483647)))::INTEGER
           AS points,
       price > 5 AND NOT isnan(price) AS above_threshold,
       CASE WHEN lower(department) IN ('coffee', 'electronics') THEN lower(department) END AS branch
FROM decoded_messages
WHERE card_number IS NOT NULL
