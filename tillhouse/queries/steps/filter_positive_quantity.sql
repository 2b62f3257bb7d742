SELECT * FROM day_raw_lines WHERE quantity > 0
