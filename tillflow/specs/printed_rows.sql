-- The purchase rows with a card, with price and amount spelt as they are printed.
WITH spelt AS (
    SELECT *, list_transform([price, amount], lambda x: CASE
        WHEN isnan(x) THEN 'NaN'
        WHEN isinf(x) THEN if(x > 0, 'Infinity', '-Infinity')
        WHEN x = 0 OR (abs(x) >= 0.001 AND abs(x) < 1e7) THEN x::VARCHAR
        ELSE regexp_replace(
            list_filter(
                list_transform(range(1, 17), lambda digits: printf('%.' || digits || 'e', x)),
                lambda spelling: spelling::DOUBLE = x
            )[1], 'e\+?(-?)0*', 'E\1')
    END) AS spellings
    FROM carded_rows
)
SELECT *, spellings[1] AS price_text, spellings[2] AS amount_text FROM spelt
