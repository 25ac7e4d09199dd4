SELECT utc_date::DATE AS purchase_day, zip_code, item_purchased AS item, count(*) AS purchase_count,
       sum(sold) AS sold_amount, sum(refunded) AS refunded_amount,
       count(*) FILTER (NOT isfinite(amount)) AS unpriced_count
FROM carded_records
GROUP BY ALL
