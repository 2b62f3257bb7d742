SELECT *, net_revenue::DOUBLE / orders_count AS aov_net
FROM (
    SELECT
        ingestion_date, region, year, month,
        sum(quantity)::BIGINT AS items_sold,
        sum(gross)::DECIMAL(20, 2) AS gross_revenue,
        sum(net)::DECIMAL(20, 4) AS net_revenue
    FROM clean_lines
    GROUP BY ALL
)
JOIN (SELECT ingestion_date, region, year, month, count(*) AS orders_count FROM clean_orders GROUP BY ALL)
    USING (ingestion_date, region, year, month)
