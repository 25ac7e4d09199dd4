-- One row per accepted message and output that it reaches.
SELECT 'patterns' AS output_name, * FROM accepted_messages
UNION ALL
SELECT 'rewards', * FROM accepted_messages
UNION ALL
SELECT 'purchases', * FROM accepted_messages WHERE above_threshold AND purchase_date IS NOT NULL
UNION ALL
SELECT branch, * FROM accepted_messages WHERE branch IS NOT NULL
UNION ALL
SELECT 'security', * FROM accepted_messages WHERE employee_id = '50' AND purchase_date IS NOT NULL
