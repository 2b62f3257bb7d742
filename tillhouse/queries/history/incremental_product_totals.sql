-- A row last changed where the run of equal totals that reaches the newest snapshot begins.
SELECT product_id, year, month, items_sold, net_revenue, min(ingestion_date) AS last_changed
FROM (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY product_id, year, month, items_sold, net_revenue ORDER BY snapshot_no
    ) AS run
    FROM product_months
    JOIN snapshot_calendar USING (ingestion_date)
)
GROUP BY product_id, year, month, items_sold, net_revenue, run
HAVING bool_or(next_date IS NULL)
