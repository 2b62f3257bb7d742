SELECT
    dataset, file_name,
    count(*) FILTER (record IS NULL) AS skipped_lines,
    count(record) FILTER (problem IS NULL) AS good_lines,
    count(*) FILTER (problem = 'shape') AS shape_lines,
    count(*) FILTER (problem = 'value') AS value_lines
FROM (
    SELECT 'orders' AS dataset, file_name, parsed.row_seq AS record, problem
    FROM orders_csv LEFT JOIN read_orders_csv AS parsed USING (row_seq)
    UNION ALL
    SELECT 'order_items', file_name, parsed.row_seq, problem
    FROM order_items_csv LEFT JOIN read_order_items_csv AS parsed USING (row_seq)
)
GROUP BY ALL
