SELECT record_id, msg_key, reward_id, amount AS purchase_total,
       points AS total_reward_points, points AS current_reward_points
FROM carded_rows
