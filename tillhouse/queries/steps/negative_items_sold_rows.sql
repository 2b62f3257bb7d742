SELECT count(*) - count(batch_id) AS negative_items_sold_rows, count(batch_id) AS in_waiting_batches
FROM standing_and_waiting_facts WHERE items_sold < 0
