-- The valid lines of clean orders in each snapshot, priced. An unknown discount gives a net of 0.
SELECT *, quantity * unit_price::DECIMAL(20, 2) AS gross, coalesce(gross * (1 - discount_pct), 0) AS net
FROM (
    SELECT
        line.* REPLACE (
            CASE WHEN discount_pct < 0 THEN 0 WHEN discount_pct > 0.30 THEN 0.30 ELSE discount_pct END::DECIMAL(4, 2)
                AS discount_pct
        ),
        line.discount_pct AS raw_discount,
        order_ts, customer_id, region, year, month
    FROM bronze_order_items AS line
    JOIN clean_orders USING (ingestion_date, order_id)
    WHERE quantity > 0 AND unit_price > 0
)
