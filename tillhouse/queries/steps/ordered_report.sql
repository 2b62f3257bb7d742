SELECT region, year, month, net_revenue FROM conform_fact_types
