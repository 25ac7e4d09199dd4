WITH months AS (
    SELECT DISTINCT reward_id, date_trunc('month', timezone('UTC', arrived_at))::DATE AS month
    FROM carded_records
), cohorts AS (
    SELECT reward_id, min(month) AS cohort_month,
           count(*) OVER (PARTITION BY min(month)) AS cohort_accounts
    FROM months
    GROUP BY reward_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(*) AS active_accounts, cohort_accounts, count(*) / cohort_accounts AS retention
FROM months JOIN cohorts USING (reward_id)
GROUP BY cohort_month, month, cohort_accounts
