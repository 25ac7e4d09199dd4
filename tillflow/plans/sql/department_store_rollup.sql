SELECT ['route_store', 'route', 'store', 'total'][grouping(route, store_id) + 1] AS grain,
       route, store_id, count(*) AS purchase_count, count(DISTINCT customer_id) AS customer_count,
       sum(quantity)::BIGINT AS unit_count,
       sum(sold) AS sold_amount, sum(refunded) AS refunded_amount
FROM (SELECT *, coalesce(branch, 'other') AS route FROM carded_records)
GROUP BY CUBE (route, store_id)
HAVING count(*) > 0
