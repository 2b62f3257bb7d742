SELECT * FROM day_raw_lines WHERE unit_price > 0
