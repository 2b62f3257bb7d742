SELECT
    batch_id,
    count(*) AS row_count,
    count(*) FILTER (time_id IS NULL OR region_id IS NULL) AS null_key_rows,
    count(*) FILTER (
        orders_count IS NULL OR items_sold IS NULL OR gross_revenue IS NULL OR net_revenue IS NULL OR aov_net IS NULL
    ) AS null_measure_rows,
    count(*) FILTER (copy_no > 1 AND time_id IS NOT NULL AND region_id IS NOT NULL) AS duplicate_key_rows,
    count(time_id) FILTER (year IS NULL) AS unknown_time_rows,
    count(region_id) FILTER (region IS NULL) AS unknown_region_rows,
    null_key_rows + null_measure_rows + duplicate_key_rows + unknown_time_rows + unknown_region_rows = 0 AS accepted
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, time_id, region_id) AS copy_no FROM fact_sales_batches)
LEFT JOIN wh_dim_time USING (time_id)
LEFT JOIN wh_dim_region USING (region_id)
GROUP BY batch_id
