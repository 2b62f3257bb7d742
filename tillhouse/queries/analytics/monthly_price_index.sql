WITH RECURSIVE sold AS (
    SELECT product_id, year, month, sum(quantity) AS units, sum(gross) AS gross
    FROM day_lines
    WHERE product_id IS NOT NULL
    GROUP BY ALL
), indexes AS (
    SELECT DISTINCT 0 AS iteration, year, month, 1.0::DOUBLE AS level FROM sold
    UNION ALL
    SELECT iteration + 1, year, month, sum(gross) / sum(base_price * units)
    FROM (
        SELECT *, sum(gross / level) OVER own / sum(units) OVER own AS base_price
        FROM sold
        JOIN indexes USING (year, month)
        WHERE iteration < 10
        WINDOW own AS (PARTITION BY product_id)
    )
    GROUP BY iteration, year, month
)
SELECT *, gross_revenue / price_index AS real_revenue
FROM (
    SELECT year, month, gross_revenue, level / avg(level) OVER () AS price_index
    FROM indexes
    JOIN (SELECT year, month, sum(gross)::DECIMAL(20, 2) AS gross_revenue FROM sold GROUP BY ALL) USING (year, month)
    WHERE iteration = 10
)
