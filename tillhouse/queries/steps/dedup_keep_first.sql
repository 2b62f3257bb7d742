SELECT * FROM drop_missing_required QUALIFY row_seq = min(row_seq) OVER (PARTITION BY order_id)
