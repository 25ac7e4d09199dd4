-- Amounts are grouped as text, which keeps 0.0 and -0.0 apart.
SELECT zip_code, item_purchased AS item, any_value(amount) AS amount,
       min(purchase_date) AS first_purchase_date, count(*) AS row_count
FROM carded_rows
GROUP BY zip_code, item_purchased, replace(amount::VARCHAR, '-nan', 'nan')
