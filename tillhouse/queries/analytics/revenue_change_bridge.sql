WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY year, month) AS month_no FROM product_month_totals
), compared AS (
    SELECT
        month_no, now.net_revenue AS net_now, earlier.net_revenue AS net_before,
        (now.items_sold - earlier.items_sold) * (earlier.net_revenue * 10000)::HUGEINT AS scaled,
        sign(scaled) * ((2 * abs(scaled) + earlier.items_sold) // (2 * earlier.items_sold)) * 0.0001 AS volume
    FROM numbered AS now
    FULL JOIN (SELECT * REPLACE (month_no + 1 AS month_no) FROM numbered) AS earlier USING (product_id, month_no)
)
SELECT
    year, month,
    sum(coalesce(net_now, 0) - coalesce(net_before, 0))::DECIMAL(20, 4) AS net_change,
    coalesce(sum(net_now) FILTER (net_before IS NULL), 0)::DECIMAL(20, 4) AS new_effect,
    coalesce(-sum(net_before) FILTER (net_now IS NULL), 0)::DECIMAL(20, 4) AS lost_effect,
    coalesce(sum(volume), 0)::DECIMAL(20, 4) AS volume_effect,
    (net_change - new_effect - lost_effect - volume_effect)::DECIMAL(20, 4) AS price_effect
FROM compared
JOIN (SELECT DISTINCT month_no, year, month FROM numbered WHERE month_no > 1) USING (month_no)
GROUP BY year, month
