WITH RECURSIVE occurrences AS (
    SELECT order_id, [product_id] AS products, (SELECT count(DISTINCT order_id) FROM basket_items) AS all_baskets
    FROM basket_items
    UNION ALL
    SELECT order_id, list_append(products, product_id), all_baskets
    FROM occurrences
    JOIN basket_items USING (order_id)
    WHERE len(products) < 4 AND product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= greatest(5, all_baskets * 0.0005)
)
SELECT products, len(products)::INT AS set_size, count(*) AS baskets, count(*) / max(all_baskets) AS support
FROM occurrences
WHERE len(products) > 1
GROUP BY products
