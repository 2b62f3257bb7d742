SELECT
    ingestion_date, product_id, count(*) AS line_count,
    count(*) FILTER (bad_quantity) AS bad_quantity_lines,
    count(*) FILTER (bad_price) AS bad_price_lines,
    count(*) FILTER (bad_discount) AS bad_discount_lines,
    count(*) FILTER (no_order) AS no_order_lines,
    count(*) FILTER (bad_quantity OR bad_price OR bad_discount OR no_order) AS bad_lines
FROM (
    SELECT
        *,
        (quantity > 0) IS NOT TRUE AS bad_quantity,
        (unit_price > 0) IS NOT TRUE AS bad_price,
        (discount_pct BETWEEN 0 AND 0.30) IS NOT TRUE AS bad_discount,
        (order_id <> 'ORD-99999999') IS NOT TRUE AS no_order
    FROM bronze_order_items
)
GROUP BY ALL
