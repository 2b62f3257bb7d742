SELECT *
FROM (
    SELECT *, NULL::BIGINT AS last_batch_id FROM wh_fact_sales
    UNION ALL
    SELECT * EXCLUDE (batch_id), batch_id FROM fact_sales_batches
    WHERE batch_id IN (SELECT batch_id FROM constraint_violations WHERE accepted)
)
QUALIFY row_number() OVER (PARTITION BY time_id, region_id ORDER BY last_batch_id DESC NULLS LAST) = 1
