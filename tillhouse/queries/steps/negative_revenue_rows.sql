SELECT count(*) - count(batch_id) AS negative_revenue_rows, count(batch_id) AS in_waiting_batches
FROM standing_and_waiting_facts WHERE net_revenue < 0
