SELECT year, month, sum(orders_count)::BIGINT AS orders_count, sum(items_sold)::BIGINT AS items_sold
FROM conform_fact_types
GROUP BY ALL
