WITH saved AS (
    SELECT reward_id, arg_max(total_reward_points, (saved_at, snapshot_id)) AS opening
    FROM reward_balances
    GROUP BY ALL
)
SELECT reward_id, count(*) AS purchase_count,
       (coalesce(opening, 0) + sum(points))::BIGINT AS total_reward_points,
       arg_max(points, (arrived_at, record_id)) AS current_reward_points
FROM carded_records LEFT JOIN saved USING (reward_id)
GROUP BY reward_id, opening
