-- Every two products that share a basket, with the baskets of both and of each.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_items
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b,
    count(*) AS pair_baskets, a.baskets AS baskets_a, b.baskets AS baskets_b
FROM items AS a
JOIN items AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
