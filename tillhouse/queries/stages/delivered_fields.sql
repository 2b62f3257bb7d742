-- The unquoted fields of each delivered line; null where the quoting is wrong.
SELECT
    dataset, row_seq,
    CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
        CASE WHEN text NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan') THEN text END
        FOR text IN [
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ]
    ] END AS fields
FROM (SELECT 'orders' AS dataset, * FROM orders_csv UNION ALL SELECT 'order_items', * FROM order_items_csv)
WHERE line_no <> 1 AND raw_line <> ''
