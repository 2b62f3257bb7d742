SELECT * FROM top_months_per_region
