SELECT time_id, year, month, false AS is_new FROM wh_dim_time
UNION ALL
SELECT (SELECT coalesce(max(time_id), 0) FROM wh_dim_time) + row_number() OVER (ORDER BY year, month), year, month, true
FROM (SELECT year, month FROM day_lines EXCEPT SELECT year, month FROM wh_dim_time)
