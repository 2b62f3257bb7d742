SELECT
    line.*,
    CASE
        WHEN (quantity > 0) IS NOT TRUE THEN 'bad_quantity'
        WHEN (unit_price > 0) IS NOT TRUE THEN 'bad_price'
        WHEN row_seq IS NULL THEN 'orphan'
    END AS reason
FROM bronze_order_items AS line
LEFT JOIN clean_orders USING (ingestion_date, order_id)
WHERE reason IS NOT NULL
