SELECT
    *,
    pair_baskets / baskets_a AS confidence_a_to_b,
    pair_baskets / baskets_b AS confidence_b_to_a,
    pair_baskets * (SELECT count(DISTINCT order_id) FROM basket_items) / (baskets_a * baskets_b) AS lift
FROM shared_baskets
WHERE pair_baskets >= 5
