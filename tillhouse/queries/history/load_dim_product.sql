SELECT
    row_number() OVER (ORDER BY first_seen, product_id) AS product_key, product_id, first_seen, last_seen,
    min(order_ts) AS first_sold_ts, max(order_ts) AS last_sold_ts,
    last(unit_price ORDER BY order_ts, unit_price) AS latest_price
FROM (
    SELECT *, min(ingestion_date) OVER own AS first_seen, max(ingestion_date) OVER own AS last_seen
    FROM clean_lines
    WHERE product_id IS NOT NULL
    WINDOW own AS (PARTITION BY product_id)
)
WHERE ingestion_date = last_seen
GROUP BY product_id, first_seen, last_seen
