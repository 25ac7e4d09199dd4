SELECT record_id, purchase_date, employee_id, item_purchased,
       concat_ws(chr(10),
                 '======================== RECORD SAVED====================',
                 strftime(utc_date, '%a %b %d %H:%M:%S UTC %Y'),
                 employee_id,
                 coalesce(item_purchased, 'null'),
                 '======================== RECORD END ====================') AS notice
FROM carded_rows
WHERE employee_id = '50' AND purchase_date IS NOT NULL
