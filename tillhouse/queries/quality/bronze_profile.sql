-- Percentages are computed in hundredths, with exact halves going to the even neighbour.
WITH counted AS (
    SELECT
        ingestion_date,
        count(row_seq) AS order_rows,
        count(*) - count(row_seq) AS item_rows,
        min(order_ts) AS min_order_ts,
        max(order_ts) AS max_order_ts,
        [(order_rows - count(region)) * 10000, (order_rows - count(payment_method)) * 10000] AS scaled_nulls,
        count(*) FILTER (row_seq IS NULL AND order_id = 'ORD-99999999') AS placeholder_lines,
        nullif(order_rows, 0) AS whole
    FROM (SELECT * FROM bronze_orders UNION ALL BY NAME SELECT * FROM bronze_order_items)
    GROUP BY ingestion_date
), rounded AS (
    SELECT
        *,
        [part // whole + (2 * (part % whole) + part // whole % 2 > whole)::INT FOR part IN scaled_nulls] AS hundredths
    FROM counted
)
SELECT
    ingestion_date, order_rows, item_rows, min_order_ts, max_order_ts,
    (hundredths[1] * 0.01)::DECIMAL(5, 2) AS null_region_pct,
    (hundredths[2] * 0.01)::DECIMAL(5, 2) AS null_payment_pct,
    placeholder_lines
FROM rounded
