WITH existing AS (SELECT DISTINCT purchase_date, employee_id, item_purchased FROM security_records)
SELECT *, 'existing' AS origin FROM existing
UNION ALL
SELECT *, 'inserted' FROM (
    SELECT purchase_date, employee_id, item_purchased
    FROM carded_rows
    WHERE employee_id = '50' AND purchase_date IS NOT NULL
    EXCEPT
    SELECT * FROM existing
)
