SELECT incoming.*, CASE WHEN standing.time_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM incoming_product_facts AS incoming
LEFT JOIN wh_fact_top_products AS standing USING (time_id, product_id)
UNION ALL
SELECT *, 'kept' FROM wh_fact_top_products ANTI JOIN incoming_product_facts USING (time_id, product_id)
