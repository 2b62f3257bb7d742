SELECT NULL AS batch_id, * FROM wh_fact_sales UNION ALL SELECT * FROM fact_sales_batches
