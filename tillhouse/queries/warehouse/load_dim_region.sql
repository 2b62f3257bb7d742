SELECT region_id, region, false AS is_new FROM wh_dim_region
UNION ALL
SELECT (SELECT coalesce(max(region_id), 0) FROM wh_dim_region) + row_number() OVER (ORDER BY region), region, true
FROM (SELECT region FROM day_lines EXCEPT SELECT region FROM wh_dim_region)
