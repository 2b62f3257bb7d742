SELECT region, year, month, items_sold, gross_revenue, net_revenue FROM sales_monthly_by_region
