WITH records AS (
    SELECT *, coalesce(regexp_replace(card_number, '[^0-9]', '', 'g'), '') AS card
    FROM purchase_records
    WHERE customer_id IS NOT NULL AND item_purchased IS NOT NULL AND purchase_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), sales AS (
    SELECT * FROM records
    WHERE quantity > 0 AND length(card) >= 13
    QUALIFY record_id = max(record_id)
        OVER (PARTITION BY customer_id, card, item_purchased, purchase_date)
)
SELECT refund.record_id, refund.employee_id, refund.price,
       sale.record_id AS sale_record_id, sale.price AS sale_price,
       ((epoch_us(refund.purchase_date) - epoch_us(sale.purchase_date)) // 86400000000)::INTEGER
           AS days_since_sale,
       CASE WHEN length(refund.card) < 13 THEN 'no_card'
            WHEN sale.record_id IS NULL THEN 'no_sale'
            WHEN refund.price > sale.price AND NOT isnan(refund.price) THEN 'above_sale_price'
            ELSE 'matched' END AS finding
FROM records AS refund
ASOF LEFT JOIN sales AS sale USING (customer_id, card, item_purchased, purchase_date)
WHERE refund.quantity < 0
