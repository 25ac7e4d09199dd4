-- Frequent sets grow by one later item at a time, each with the baskets that hold it.
WITH RECURSIVE total AS (
    SELECT count(DISTINCT basket) AS baskets, greatest(3, ceil(baskets / 1000)) AS needed
    FROM basket_lines
), held (item_set, basket) AS (
    SELECT [item], basket FROM basket_lines
    QUALIFY count(*) OVER (PARTITION BY item) >= (SELECT needed FROM total)
    UNION ALL
    SELECT list_append(item_set, item), basket FROM held JOIN basket_lines USING (basket)
    WHERE item > item_set[-1]
    QUALIFY count(*) OVER (PARTITION BY item_set, item) >= (SELECT needed FROM total)
)
SELECT item_set, len(item_set)::INTEGER AS set_size, count(*) AS basket_count,
       count(*) / (SELECT baskets FROM total) AS support
FROM held
WHERE len(item_set) > 1
GROUP BY item_set
