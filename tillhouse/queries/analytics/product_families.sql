WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM shared_baskets
    WHERE pair_baskets >= 3 AND 10 * pair_baskets >= baskets_a + baskets_b - pair_baskets
), reach AS (
    SELECT product_id, product_id AS relative FROM basket_items
    UNION
    SELECT reach.product_id, partner FROM reach JOIN links ON links.product_id = reach.relative
)
SELECT
    product_id, min(relative) AS family_id, count(*) AS family_size,
    (SELECT count(*) FROM links WHERE links.product_id = reach.product_id) AS link_count
FROM reach
GROUP BY product_id
