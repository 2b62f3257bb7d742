SELECT order_id, line_id, product_id, quantity, unit_price, median_price, product_lines
FROM day_lines
JOIN (
    SELECT
        product_id, len(prices) AS product_lines,
        ((prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) * 0.5)::DECIMAL(13, 3) AS median_price
    FROM (SELECT product_id, list(unit_price ORDER BY unit_price) AS prices FROM day_lines GROUP BY ALL)
) USING (product_id)
WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price
