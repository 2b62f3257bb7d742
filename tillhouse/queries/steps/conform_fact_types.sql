-- Decimals divide as doubles, so the average is rounded in whole numbers.
SELECT
    region, year, month, orders_count, items_sold, gross_revenue::DECIMAL(18, 2) AS gross_revenue,
    round(mart.net_revenue, 2)::DECIMAL(18, 2) AS net_revenue,
    (((mart.net_revenue * 10000)::HUGEINT + 50 * orders_count) // (100 * orders_count) * 0.01)::DECIMAL(18, 2)
        AS aov_net
FROM sales_monthly_by_region AS mart
