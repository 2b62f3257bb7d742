SELECT year, month, sum(net_revenue)::DECIMAL(18, 2) AS net_revenue FROM conform_fact_types GROUP BY ALL
