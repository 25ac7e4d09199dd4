SELECT record_id, min(watch_id) AS watch_id, purchase_date, p.employee_id, item_purchased
FROM carded_records p JOIN watched_employees w ON lower(p.employee_id) = lower(w.employee_id)
WHERE purchase_date IS NOT NULL
  AND (watch_from IS NULL OR purchase_date >= watch_from)
  AND (watch_until IS NULL OR purchase_date < watch_until)
GROUP BY ALL
