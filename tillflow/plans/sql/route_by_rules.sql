WITH matched AS (
    SELECT *, (
        SELECT min(r.rule_id) FROM route_rules r
        WHERE (r.department IS NULL OR lower(r.department) = lower(p.department))
          AND (r.price_above IS NULL OR (p.price > r.price_above AND NOT isnan(p.price)))
    ) AS rule_id
    FROM carded_rows p
)
SELECT record_id, rule_id, topic, masked_card, matched.department, price
FROM matched JOIN route_rules USING (rule_id)
