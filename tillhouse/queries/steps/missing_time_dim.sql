SELECT count(*) - count(batch_id) AS missing_time_dim, count(batch_id) AS in_waiting_batches
FROM standing_and_waiting_facts ANTI JOIN wh_dim_time USING (time_id)
