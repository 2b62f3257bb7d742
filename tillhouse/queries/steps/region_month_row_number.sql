SELECT
    region, year, month, net_revenue,
    row_number() OVER (PARTITION BY region ORDER BY net_revenue DESC, year, month)::INT AS position
FROM conform_fact_types
