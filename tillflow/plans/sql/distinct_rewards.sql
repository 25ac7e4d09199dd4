-- Totals are grouped as text, which keeps 0.0 and -0.0 apart.
SELECT reward_id, any_value(amount) AS purchase_total, points AS total_reward_points,
       points AS current_reward_points, 0 AS days_from_last_purchase, count(*) AS row_count
FROM carded_rows
GROUP BY reward_id, points, replace(amount::VARCHAR, '-nan', 'nan')
