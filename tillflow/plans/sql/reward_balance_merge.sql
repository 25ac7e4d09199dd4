WITH saved AS (
    SELECT reward_id, arg_max(total_reward_points, (saved_at, snapshot_id))::BIGINT AS previous
    FROM reward_balances
    GROUP BY ALL
), earned AS (
    SELECT reward_id, sum(points)::BIGINT AS points FROM carded_records GROUP BY ALL
)
SELECT reward_id, coalesce(previous, 0) AS previous_points, coalesce(points, 0) AS earned_points,
       previous_points + earned_points AS total_reward_points,
       CASE WHEN previous IS NULL THEN 'inserted' WHEN points IS NULL THEN 'kept' ELSE 'updated' END
           AS merge_action
FROM saved FULL JOIN earned USING (reward_id)
