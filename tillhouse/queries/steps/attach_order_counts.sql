SELECT * EXCLUDE (aov_net) FROM sales_monthly_by_region
