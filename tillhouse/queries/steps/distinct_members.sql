SELECT DISTINCT year, month FROM day_lines
