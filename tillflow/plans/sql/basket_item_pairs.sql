WITH lines AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM basket_lines)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_baskets,
       a.baskets AS a_baskets, b.baskets AS b_baskets,
       count(*) * (SELECT count(DISTINCT basket) FROM lines) / (a.baskets * b.baskets) AS lift
FROM lines a JOIN lines b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets
HAVING count(*) >= 3
