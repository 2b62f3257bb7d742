SELECT
    *,
    coalesce(
        (
            SELECT CASE
                WHEN bool_or(raw.ingestion_date = orphan.ingestion_date) THEN 'dropped'
                WHEN bool_or(raw.ingestion_date > orphan.ingestion_date) THEN 'late'
                WHEN count(*) > 0 THEN 'erased'
            END
            FROM bronze_orders AS raw
            WHERE raw.order_id = orphan.order_id
        ),
        'unknown'
    ) AS cause
FROM (
    SELECT
        ingestion_date, order_id, count(*) AS line_count,
        coalesce(sum(quantity * unit_price) FILTER (quantity > 0 AND unit_price > 0), 0)::DECIMAL(20, 2)
            AS gross_at_stake
    FROM bronze_order_items
    ANTI JOIN clean_orders USING (ingestion_date, order_id)
    WHERE order_id IS NOT NULL
    GROUP BY ALL
) AS orphan
