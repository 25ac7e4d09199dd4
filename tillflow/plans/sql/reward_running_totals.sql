SELECT record_id, reward_id, purchase_date, points AS current_reward_points,
       (sum(points) OVER (PARTITION BY reward_id ORDER BY purchase_date NULLS FIRST))::BIGINT
           AS total_reward_points
FROM carded_records
