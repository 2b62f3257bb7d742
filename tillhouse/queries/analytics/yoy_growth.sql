SELECT
    * EXCLUDE (change, base),
    (sign(change) * ((abs(change) * 20000 + base) // (2 * base)) * 0.0001)::DECIMAL(24, 4) AS yoy_growth_rate
FROM (
    SELECT
        now.region, now.year, now.month, now.net_revenue,
        sum(now.net_revenue) OVER (PARTITION BY now.region, now.year ORDER BY now.month)::DECIMAL(20, 4) AS ytd_revenue,
        earlier.net_revenue AS prev_year_revenue,
        ((now.net_revenue - earlier.net_revenue) * 10000)::HUGEINT AS change,
        nullif(earlier.net_revenue * 10000, 0)::HUGEINT AS base
    FROM sales_monthly_by_region AS now
    LEFT JOIN sales_monthly_by_region AS earlier
        ON earlier.region = now.region AND earlier.year = now.year - 1 AND earlier.month = now.month
)
