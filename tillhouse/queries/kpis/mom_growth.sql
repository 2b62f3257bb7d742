-- Decimals divide as doubles, so the rate is rounded in whole numbers.
SELECT
    * EXCLUDE (change, base),
    (sign(change) * ((abs(change) * 20000 + base) // (2 * base)) * 0.0001)::DECIMAL(24, 4) AS mom_growth_rate
FROM (
    SELECT
        *,
        ((net_revenue - prev_month_revenue) * 100)::HUGEINT AS change,
        nullif(prev_month_revenue * 100, 0)::HUGEINT AS base
    FROM previous_month_revenue
)
