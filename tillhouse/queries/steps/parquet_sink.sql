SELECT * FROM clamp_discount WHERE quantity > 0 AND unit_price > 0
