SELECT *, lag(net_revenue) OVER (ORDER BY year, month) AS prev_month_revenue FROM revenue_by_month
