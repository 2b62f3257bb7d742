SELECT incoming.*, CASE WHEN standing.time_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM incoming_sales_facts AS incoming
LEFT JOIN wh_fact_sales AS standing USING (time_id, region_id)
UNION ALL
SELECT *, 'kept' FROM wh_fact_sales ANTI JOIN incoming_sales_facts USING (time_id, region_id)
