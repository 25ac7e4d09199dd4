-- The purchase records with a card, each once.
SELECT * FROM carded_rows QUALIFY row_number() OVER (PARTITION BY record_id) = 1
