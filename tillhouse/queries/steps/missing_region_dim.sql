SELECT count(*) - count(batch_id) AS missing_region_dim, count(batch_id) AS in_waiting_batches
FROM standing_and_waiting_facts ANTI JOIN wh_dim_region USING (region_id)
