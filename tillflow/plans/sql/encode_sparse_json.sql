WITH dated AS (
    SELECT *, strftime(utc_date, '"%b %-d, %Y %-I:%M:%S %p"') AS date_json FROM printed_rows
), records AS (
    SELECT record_id, 'purchase' AS record_type, isfinite(price) AS encodable,
           ['"firstName":' || to_json(first_name), '"lastName":' || to_json(last_name),
            '"customerId":' || to_json(customer_id), '"creditCardNumber":' || to_json(masked_card),
            '"itemPurchased":' || to_json(item_purchased), '"department":' || to_json(department),
            '"employeeId":' || to_json(employee_id), '"quantity":' || quantity,
            '"price":' || price_text, '"purchaseDate":' || date_json,
            '"zipCode":' || to_json(zip_code), '"storeId":' || to_json(store_id)] AS fields
    FROM dated
    UNION ALL
    SELECT record_id, 'pattern', isfinite(amount),
           ['"zipCode":' || to_json(zip_code), '"item":' || to_json(item_purchased),
            '"date":' || date_json, '"amount":' || amount_text]
    FROM dated
    UNION ALL
    SELECT record_id, 'reward', isfinite(amount),
           ['"customerId":' || to_json(reward_id), '"purchaseTotal":' || amount_text,
            '"totalRewardPoints":' || points, '"currentRewardPoints":' || points,
            '"daysFromLastPurchase":0']
    FROM dated
)
SELECT record_id, record_type,
       CASE WHEN encodable THEN list_count(fields)::INTEGER END AS field_count,
       CASE WHEN encodable THEN '{' || array_to_string(fields, ',') || '}' END AS payload
FROM records
