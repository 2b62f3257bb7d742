WITH judged AS (
    SELECT
        ingestion_date,
        order_id IS NULL OR order_ts IS NULL OR customer_id IS NULL AS missing_required,
        order_id IS NOT NULL AND row_number() OVER (PARTITION BY ingestion_date, order_id) > 1 AS duplicate_order_id,
        payment_method IS NULL AS missing_payment,
        (region IN ('North', 'South', 'East', 'West')) IS NOT TRUE AS bad_region,
        (order_status IN ('Completed', 'Cancelled', 'Returned')) IS NOT TRUE AS bad_status,
        currency IS DISTINCT FROM 'EUR' AS bad_currency
    FROM bronze_orders
    UNION ALL BY NAME
    SELECT ingestion_date, count(line.order_id) NOT BETWEEN 1 AND 6 AS bad_line_count
    FROM (SELECT DISTINCT ingestion_date, order_id FROM bronze_orders WHERE order_id IS NOT NULL)
    LEFT JOIN bronze_order_items AS line USING (ingestion_date, order_id)
    GROUP BY ingestion_date, order_id
    UNION ALL BY NAME
    SELECT
        ingestion_date,
        (quantity > 0) IS NOT TRUE AS bad_quantity,
        (unit_price > 0) IS NOT TRUE AS bad_price,
        (discount_pct BETWEEN 0 AND 0.30) IS NOT TRUE AS bad_discount,
        head.order_id IS NULL AS orphan_line
    FROM bronze_order_items
    LEFT JOIN (SELECT DISTINCT ingestion_date, order_id FROM bronze_orders) AS head USING (ingestion_date, order_id)
)
UNPIVOT (SELECT ingestion_date, count(nullif(COLUMNS(* EXCLUDE (ingestion_date)), false)) FROM judged GROUP BY ALL)
ON COLUMNS(* EXCLUDE (ingestion_date)) INTO NAME rule VALUE violations
