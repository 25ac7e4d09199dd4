-- Prices are grouped as text, which keeps 0.0 and -0.0 apart.
SELECT first_name, last_name, customer_id, card_number, item_purchased, department, employee_id,
       quantity, any_value(price) AS price, zip_code, store_id,
       min(purchase_date) AS first_purchase_date, count(*) AS row_count
FROM purchase_records
GROUP BY first_name, last_name, customer_id, card_number, item_purchased, department, employee_id,
         quantity, replace(price::VARCHAR, '-nan', 'nan'), zip_code, store_id
