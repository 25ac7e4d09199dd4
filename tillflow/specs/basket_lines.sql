-- The distinct items of each checkout.
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, purchase_date) AS basket,
       item_purchased AS item
FROM purchase_records
WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND purchase_date IS NOT NULL
  AND item_purchased IS NOT NULL AND quantity > 0
