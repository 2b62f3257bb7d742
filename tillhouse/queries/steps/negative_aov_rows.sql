SELECT count(*) - count(batch_id) AS negative_aov_rows, count(batch_id) AS in_waiting_batches
FROM standing_and_waiting_facts WHERE orders_count > 0 AND net_revenue / orders_count < 0
