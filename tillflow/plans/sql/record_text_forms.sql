WITH words AS (
    SELECT record_id, coalesce(COLUMNS(* EXCLUDE (record_id))::VARCHAR, 'null'),
           coalesce(strftime(utc_date, '%a %b %d %H:%M:%S UTC %Y'), 'null') AS date_text
    FROM printed_rows
)
SELECT record_id,
       printf($$Purchase{firstName='%s', lastName='%s', customerId='%s', creditCardNumber='%s', $$
              || $$itemPurchased='%s', department='%s', employeeId='%s', quantity=%s, price=%s, $$
              || $$purchaseDate=%s, zipCode='%s', storeId='%s'}$$,
              first_name, last_name, customer_id, masked_card, item_purchased, department,
              employee_id, quantity, price_text, date_text, zip_code, store_id) AS purchase_text,
       printf($$PurchasePattern{zipCode='%s', item='%s', date=%s, amount=%s}$$,
              zip_code, item_purchased, date_text, amount_text) AS pattern_text,
       printf($$RewardAccumulator{customerId='%s', purchaseTotal=%s, totalRewardPoints=%s, $$
              || $$currentRewardPoints=%s, daysFromLastPurchase=0}$$,
              reward_id, amount_text, points, points) AS reward_text
FROM words
