SELECT
    ingestion_date, order_id, line_id, product_id, region, year, month, quantity, unit_price, discount_pct,
    gross::DECIMAL(20, 2) AS gross_line_revenue, (gross * (1 - discount_pct))::DECIMAL(20, 4) AS net_line_revenue
FROM clean_lines
