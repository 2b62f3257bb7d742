"""Tests that query plans scale to a cluster and that operators spread skewed keys across tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    spark_partition_id,
)

from tests.builders import DAY, make_df, collect_sorted_rows
from tests.definitions import assert_matches_definition
from tillhouse.operators.cleaning import clean_lines, prepare_for_join
from tillhouse.operators.joins import (
    drop_unmatched,
    sample_hot_keys,
    lookup_join,
    salted_join,
)
from tillhouse.operators.marts import build_marts, product_mart, sales_mart
from tillhouse.operators.ordered import with_running_aggregates
from tillhouse.operators.repeating import repeat_rows
from tillhouse.operators.synthetic import (
    generate_synthetic_lines,
    generate_synthetic_orders,
    sequential_order_ids,
)
from tillhouse.queries import inputs
from tillhouse.queries.catalog import all_queries
from tillhouse.schemas import ORDER_KEY, Snapshot
from tillhouse.session import override_conf
from tillhouse.sources.scratch import stage

HOT_ORDER = "ORD-00000001"


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_sales_mart_prunes_scans_and_shuffles_each_table_once(
    spark, small, many_partitions
):
    with override_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(sales_mart(inputs.sales(spark, small, DAY)))
    assert plan.count(f"EqualTo(ingestion_date,{DAY})") == 2
    assert "GreaterThan(quantity,0)" in plan and "IsNotNull(customer_id)" in plan
    assert "payment_method" not in plan and "product_id" not in plan
    assert plan.count("Exchange hashpartitioning") == 3


def test_deduplication_and_ranking_apply_group_limits_before_shuffle(
    spark, small, many_partitions
):
    partial_limits = [
        node
        for node in get_final_plan(
            product_mart(inputs.sales(spark, small, DAY))
        ).splitlines()
        if node.endswith("Partial")
    ]
    assert ["dense_rank" in node for node in partial_limits] == [True, False]
    assert all("WindowGroupLimit" in node for node in partial_limits)


@pytest.fixture(scope="module")
def lopsided(spark) -> Snapshot:
    """Build a skewed snapshot where a third of the lines share one order ID and a quarter have a null one."""
    order_ids = sequential_order_ids(spark, 30_000, DAY)
    skewed_order_id = expr(
        f"CASE WHEN line_id IN (1, 6) THEN '{HOT_ORDER}' WHEN line_id != 2 THEN order_id END"
    )
    return prepare_for_join(
        Snapshot(
            stage(generate_synthetic_orders(order_ids)),
            stage(
                generate_synthetic_lines(order_ids).withColumn(
                    "order_id", skewed_order_id
                )
            ),
        )
    )


def test_sample_hot_keys_returns_only_skewed_keys(lopsided):
    assert set(sample_hot_keys(lopsided.lines, "order_id")) == {HOT_ORDER, None}
    assert sample_hot_keys(lopsided.lines, "product_id") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(
    spark, lopsided, many_partitions, how
):
    def compute_checksum(df):
        return df.select(count("*"), F.sum(F.hash(*sorted(df.columns)))).first()

    with override_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(lopsided.lines, lopsided.orders, ORDER_KEY, how)
        assert compute_checksum(joined_df) == compute_checksum(
            lopsided.lines.join(lopsided.orders, list(ORDER_KEY), how)
        )
        key_partitions_df = joined_df.select(
            "order_id", spark_partition_id()
        ).distinct()
        partition_counts = dict(
            key_partitions_df.groupBy("order_id").count().filter("count > 1").collect()
        )
    assert set(partition_counts) == {
        "left": {HOT_ORDER, None},
        "left_anti": {None},
    }.get(how, {HOT_ORDER})


def test_clean_lines_keeps_rows_in_input_partitions(lopsided, many_partitions):
    cleaned_df = clean_lines(
        lopsided.lines.withColumn("reader", spark_partition_id()), lopsided.orders
    )
    same_partition_df = cleaned_df.select(
        (col("reader") == spark_partition_id()).cast("int").alias("stayed")
    )
    assert same_partition_df.agg(avg("stayed")).first()[0] > 0.99


@pytest.mark.parametrize("cells", [1, 2**20])
def test_drop_unmatched_matches_semi_join_regardless_of_bitmap_saturation(
    spark, many_partitions, monkeypatch, cells
):
    monkeypatch.setattr("tillhouse.operators.joins._CELLS", cells)
    schema = {"name": "string", "day": "int"}
    keys = [
        (name, day) for name in (None, *map(str, range(200))) for day in (None, 1, 2)
    ]
    df = make_df(spark, schema, [*keys, *keys, *[("hot", 1), ("hot", 2)] * 50])
    lookup_df = make_df(spark, schema, [*keys[::2], *keys[::5], ("hot", 1)])
    assert collect_sorted_rows(
        drop_unmatched(df, lookup_df, list(schema))
    ) == collect_sorted_rows(df.join(lookup_df, list(schema), "left_semi"))


def test_build_marts_materializes_only_output_rows(spark, lopsided, many_partitions):
    marts = build_marts(lopsided)
    sales, products = map(collect_sorted_rows, marts)
    assert (sales, products) == (
        collect_sorted_rows(sales_mart(lopsided)),
        collect_sorted_rows(product_mart(lopsided)),
    )
    assert spark.read.parquet(*marts.products.inputFiles()).count() == len(sales) + len(
        products
    )


def test_skew_adds_no_scans_or_joins_to_product_mart(lopsided, many_partitions):
    plan = get_final_plan(product_mart(lopsided))
    assert plan.count("FileScan parquet") == 2
    assert plan.count("Join") == 1


@pytest.mark.parametrize(
    ("hash_limit", "join"), [("0", "SortMergeJoin"), ("64m", "ShuffledHashJoin")]
)
def test_aqe_splits_skewed_partition_in_lookup_join(
    spark, lopsided, many_partitions, hash_limit, join
):
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": hash_limit,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with override_conf(spark, skew_conf):
        joined_df = lookup_join(lopsided.lines, lopsided.orders, ORDER_KEY)
        assert f"{join}(skew=true)" in get_final_plan(
            joined_df.groupBy("region", "product_id").sum("unit_price")
        )


@pytest.mark.parametrize("group_by", [[], ["owner"]])
def test_distributed_running_aggregates_match_plain_window(
    spark, many_partitions, group_by
):
    rng = random.Random(5)
    values = [
        (
            rng.choice(["hot", "hot", f"o{rng.randrange(40)}"]),
            position,
            rng.choice([None, -3, 1, 50]),
        )
        for position in range(900)
    ]
    df = make_df(spark, {"owner": "string", "place": "int", "amount": "int"}, values)
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(desc("place"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*",
        coalesce(F.sum("amount").over(preceding_window), lit(0)).alias("sum"),
        F.max("amount").over(preceding_window).alias("max"),
    )
    actual_df = with_running_aggregates(
        df, [desc("place")], group_by, sums={"sum": "amount"}, maxima={"max": "amount"}
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    rows = actual_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row.owner == "hot"}) > 2


def test_large_rank_limit_avoids_single_task_sort_per_month(
    spark, small, many_partitions
):
    ranked_df = product_mart(inputs.sales(spark, small, DAY), ranks=5000).drop(
        "ingestion_date"
    )
    assert_matches_definition(ranked_df, small, "product_dense_rank")
    assert "dense_rank" not in get_final_plan(ranked_df)


def test_repeat_rows_distributes_large_counts_across_tasks(spark):
    counts_df = make_df(
        spark,
        {"name": "string", "times": "bigint"},
        [("none", 0), ("few", 10), ("many", 205)],
    )
    rows = (
        repeat_rows(counts_df, "times", "number", block_rows=10)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.name, row.number) for row in rows) == [
        (name, number)
        for name, times in (("few", 10), ("many", 205))
        for number in range(1, times + 1)
    ]
    assert len({row.task for row in rows if row.name == "many"}) > 2


@pytest.mark.parametrize(
    "name",
    [
        "customer_order_sequence",
        "customer_rfm",
        "price_outliers",
        "product_abc_classes",
        "product_rank_movement",
    ],
)
def test_results_are_independent_of_partition_boundaries(
    spark, awkward, many_partitions, name
):
    assert_matches_definition(all_queries()[name](spark, awkward), awkward, name)


@pytest.mark.parametrize(
    "name", ["monthly_price_index", "mom_growth", "read_order_items_csv"]
)
def test_results_match_with_ansi_mode_and_aqe_disabled(spark, awkward, name):
    with override_conf(
        spark,
        {"spark.sql.ansi.enabled": "false", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_matches_definition(all_queries()[name](spark, awkward), awkward, name)
