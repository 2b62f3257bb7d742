SELECT * FROM product_dense_rank WHERE rank_by_net_revenue <= 10
