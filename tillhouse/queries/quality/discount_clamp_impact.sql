SELECT
    year, month, count(*) AS line_count,
    count(*) FILTER (raw_discount < 0) AS raised_lines,
    count(*) FILTER (raw_discount > 0.30) AS lowered_lines,
    count(*) FILTER (raw_discount > 0.50) AS invalid_lines,
    count(*) FILTER (raw_discount IS NULL) AS null_lines,
    sum(net)::DECIMAL(20, 4) AS net_revenue,
    coalesce(sum(gross * (1 - raw_discount)), 0)::DECIMAL(20, 4) AS net_unclamped,
    sum(CASE WHEN raw_discount > 0.50 THEN 0 ELSE net END)::DECIMAL(20, 4) AS net_without_invalid
FROM day_lines
GROUP BY ALL
