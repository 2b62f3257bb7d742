WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_ts))::DATE AS cohort_month FROM order_totals GROUP BY ALL
)
SELECT
    cohort_month, date_diff('month', cohort_month, order_ts::DATE)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
    sum(net_revenue)::DECIMAL(20, 4) AS net_revenue
FROM order_totals
JOIN cohorts USING (customer_id)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
