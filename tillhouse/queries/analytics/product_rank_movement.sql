WITH ranked AS (
    SELECT *, year * 12 + month AS month_no FROM product_dense_rank
), streaks AS (
    SELECT product_id, month_no, row_number() OVER (PARTITION BY product_id, run ORDER BY month_no) AS streak
    FROM (
        SELECT *, month_no - row_number() OVER (PARTITION BY product_id ORDER BY month_no) AS run
        FROM ranked
        WHERE rank_by_net_revenue <= 10
    )
)
SELECT ranked.* EXCLUDE (month_no), previous_rank, coalesce(streak, 0)::INT AS top_ten_streak
FROM ranked
LEFT JOIN streaks USING (product_id, month_no)
LEFT JOIN (SELECT product_id, month_no + 1 AS month_no, rank_by_net_revenue AS previous_rank FROM ranked)
    USING (product_id, month_no)
