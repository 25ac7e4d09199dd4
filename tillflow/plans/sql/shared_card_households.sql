WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, regexp_replace(card_number, '[^0-9]', '', 'g') AS card
    FROM purchase_records
    WHERE customer_id <> '' AND length(card) >= 13
), links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other FROM uses a JOIN uses b USING (card)
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM purchase_records WHERE customer_id <> ''
    UNION
    SELECT other, origin FROM reached JOIN links USING (customer_id) WHERE origin < other
), members AS (
    SELECT customer_id, min(origin) AS household_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT household_id, count(DISTINCT customer_id) AS household_size,
           count(DISTINCT card) AS household_cards
    FROM members LEFT JOIN uses USING (customer_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (household_id)
