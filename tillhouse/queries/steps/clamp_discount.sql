SELECT * REPLACE (
    CASE WHEN discount_pct < 0 THEN 0 WHEN discount_pct > 0.30 THEN 0.30 ELSE discount_pct END::DECIMAL(4, 2)
        AS discount_pct
)
FROM day_raw_lines
