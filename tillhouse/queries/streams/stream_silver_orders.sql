SELECT * EXCLUDE (row_seq, year, month) FROM clean_orders
