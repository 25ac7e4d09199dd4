WITH marked AS (
    SELECT *, reward_id IS DISTINCT FROM lag(reward_id)
              OVER (PARTITION BY customer_id ORDER BY arrived_at, record_id) AS changed
    FROM carded_records
    WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (changed)
              OVER (PARTITION BY customer_id ORDER BY arrived_at, record_id) AS version_no
    FROM marked
)
SELECT customer_id, version_no, reward_id, min(arrived_at) AS valid_from,
       lead(min(arrived_at)) OVER (PARTITION BY customer_id ORDER BY version_no) AS valid_until,
       count(*) AS record_count
FROM numbered
GROUP BY customer_id, version_no, reward_id
