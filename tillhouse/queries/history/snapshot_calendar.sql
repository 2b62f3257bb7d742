SELECT
    ingestion_date,
    row_number() OVER by_date AS snapshot_no,
    lag(ingestion_date) OVER by_date AS previous_date,
    lead(ingestion_date) OVER by_date AS next_date
FROM (SELECT DISTINCT ingestion_date FROM bronze_orders)
WINDOW by_date AS (ORDER BY ingestion_date)
