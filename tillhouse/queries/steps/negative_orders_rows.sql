SELECT count(*) - count(batch_id) AS negative_orders_rows, count(batch_id) AS in_waiting_batches
FROM standing_and_waiting_facts WHERE orders_count < 0
