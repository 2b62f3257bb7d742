SELECT
    product_id, count(*) AS line_count, avg(quantity) AS mean_quantity,
    (line_count * sum(points * quantity) - sum(points) * sum(quantity)) * 100
        / (line_count * sum(points * points) - sum(points) * sum(points)) AS slope,
    mean_quantity - slope * avg(points) / 100 AS intercept
FROM (SELECT *, (discount_pct * 100)::BIGINT AS points FROM day_lines)
WHERE product_id IS NOT NULL AND points IS NOT NULL
GROUP BY product_id
HAVING count(DISTINCT points) > 1
