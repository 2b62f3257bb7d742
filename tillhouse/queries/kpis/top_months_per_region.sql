SELECT region, year, month, net_revenue FROM region_month_row_number WHERE position <= 5
