-- Every product's totals in every month of every snapshot.
SELECT
    ingestion_date, product_id, year, month,
    sum(quantity)::BIGINT AS items_sold, sum(net)::DECIMAL(20, 4) AS net_revenue
FROM clean_lines
WHERE product_id IS NOT NULL
GROUP BY ALL
