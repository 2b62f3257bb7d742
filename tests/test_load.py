from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.builders import (
    DAY,
    get_parquet_mtimes,
    make_df,
    line,
    with_read_counter,
    order,
    collect_sorted_rows,
    snapshot,
)
from tillhouse.operators.cleaning import prepare_for_join
from tillhouse.operators.constraints import ConstraintError, enforce_constraints
from tillhouse.plans import load
from tillhouse.plans.history import HistoryConflictError
from tillhouse.plans.line_fact import FACT_LINES, load_line_fact
from tillhouse.plans.load import LoadMode, import_tables, load_marts, upsert_fact
from tillhouse.plans.restatements import REJECTED_BATCHES, apply_fact_batches
from tillhouse.plans.silver import read_silver
from tillhouse.queries.sandbox import seeded_warehouse
from tillhouse.queries.warehouse import cluster_facts
from tillhouse.schemas import (
    DIM_REGION,
    DIM_TIME,
    FACT_BATCHES,
    FACT_PRODUCTS,
    FACT_SALES,
    FACTS,
    PRODUCT_MART,
    SALES_MART,
    SILVER_LINES,
    SILVER_ORDERS,
    STAR_TABLES,
    Marts,
    Snapshot,
)
from tillhouse.sources.tables import InputTableReader
from tillhouse.sources.warehouse import Warehouse


def make_measures(units):
    return 1, units, D(10), D(9), D(9)


def make_marts(spark, sales, products) -> Marts:
    """Build marts for 2025 from (region, month, units) sales tuples and (product, month) product tuples."""
    return Marts(
        make_df(
            spark,
            SALES_MART.types,
            [
                (DAY, region, 2025, month, units, D(10), D(9), 1, 9.0)
                for region, month, units in sales
            ],
        ),
        make_df(
            spark,
            PRODUCT_MART.types,
            [(DAY, product, 2025, month, 1, D(9), 1) for product, month in products],
        ),
    )


@pytest.fixture
def by_month() -> bool:
    return False


@pytest.fixture
def standing(spark, tmp_path, namespace, by_month) -> Warehouse:
    """Return a warehouse seeded with January (id 7), February (id 2) and April (id 4) for region North (id 5)."""
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), namespace, by_month)
    rows_by_table = {
        DIM_TIME: [(7, 2025, 1), (2, 2025, 2), (4, 2025, 4)],
        DIM_REGION: [(5, "North")],
        FACT_SALES: [(time_id, 5, *make_measures(1)) for time_id in (7, 2, 4)],
        FACT_PRODUCTS: [(time_id, "OLD", 1, D(9), 1) for time_id in (7, 2, 4)],
    }
    import_tables(
        warehouse,
        {
            table: make_df(spark, table.types, rows)
            for table, rows in rows_by_table.items()
        },
    )
    return warehouse


def collect_warehouse_rows(warehouse):
    return [collect_sorted_rows(table) for table in warehouse.star()]


@pytest.mark.parametrize("by_month", [False, True])
@pytest.mark.parametrize(
    ("mode", "sales", "products"),
    [
        (LoadMode.REFRESH, [(2, 6, 20), (7, 5, 10), (8, 5, 30)], [(7, "NEW")]),
        (
            LoadMode.UPSERT,
            [(2, 5, 1), (2, 6, 20), (4, 5, 1), (7, 5, 10), (8, 5, 30)],
            [(2, "OLD"), (4, "OLD"), (7, "NEW"), (7, "OLD")],
        ),
        (
            LoadMode.MONTHS,
            [(2, 6, 20), (4, 5, 1), (7, 5, 10), (8, 5, 30)],
            [(4, "OLD"), (7, "NEW")],
        ),
    ],
)
def test_load_modes_are_idempotent_and_preserve_surrogate_keys(
    spark, standing, mode, sales, products
):
    incoming_marts = make_marts(
        spark, [("North", 1, 10), ("East", 2, 20), ("North", 3, 30)], [("NEW", 1)]
    )
    for _ in range(2):
        load_marts(standing, incoming_marts, mode)
        assert collect_sorted_rows(standing.read(DIM_TIME), "time_id", "month") == [
            (2, 2),
            (4, 4),
            (7, 1),
            (8, 3),
        ]
        assert collect_sorted_rows(standing.read(DIM_REGION)) == [
            (5, "North"),
            (6, "East"),
        ]
        assert (
            collect_sorted_rows(
                standing.read(FACT_SALES), "time_id", "region_id", "items_sold"
            )
            == sales
        )
        assert (
            collect_sorted_rows(standing.read(FACT_PRODUCTS), "time_id", "product_id")
            == products
        )


@pytest.mark.parametrize("by_month", [True])
def test_replace_months_does_not_rewrite_other_partitions(spark, standing):
    def get_april_mtimes():
        return get_parquet_mtimes(f"{standing.folder(FACT_PRODUCTS)}/time_id=4")

    mtimes_before = get_april_mtimes()
    standing.replace_months(
        FACT_PRODUCTS,
        make_df(spark, FACT_PRODUCTS.types, [(7, "NEW", 1, D(9), 1)]),
        [7, 2],
    )
    assert collect_sorted_rows(
        standing.read(FACT_PRODUCTS), "time_id", "product_id"
    ) == [(4, "OLD"), (7, "NEW")]
    assert mtimes_before and get_april_mtimes() == mtimes_before


@pytest.mark.parametrize(
    ("sales", "products", "error", "message"),
    [
        ([("East", 3, 1), ("East", 3, 2)], [], ConstraintError, "duplicate_key_rows"),
        ([("East", 3, None)], [], ConstraintError, "null_measure_rows"),
        ([("East", 3, 1)], [(None, 3)], ConstraintError, "null_key_rows"),
        ([("East", 3, 1)], [("P1", 9)], PySparkException, "dim_time has no row for"),
    ],
)
def test_rejected_load_leaves_warehouse_unchanged(
    spark, standing, sales, products, error, message
):
    rows_before = collect_warehouse_rows(standing)
    with pytest.raises(error, match=message):
        load_marts(standing, make_marts(spark, sales, products))
    assert collect_warehouse_rows(standing) == rows_before


def test_orphaned_foreign_keys_and_duplicate_natural_keys_violate_constraints(
    spark, awkward
):
    star = InputTableReader(spark, awkward).extracted_star()
    star = star._replace(
        dim_region=star.dim_region.union(
            make_df(spark, DIM_REGION.types, [(50, "North")])
        )
    )
    with pytest.raises(ConstraintError) as exc_info:
        enforce_constraints(star, STAR_TABLES)
    assert str(exc_info.value).split("; ") == [
        "dim_region(region): duplicate_key_rows",
        "fact_sales_monthly(time_id, region_id): unknown_time_rows,unknown_region_rows",
        "fact_top_products_monthly(time_id, product_id): unknown_time_rows",
    ]


@pytest.mark.parametrize("by_month", [False, True])
def test_failed_upsert_leaves_existing_fact_readable(standing):
    rows_before = collect_warehouse_rows(standing)
    with pytest.raises(PySparkException, match="stopped"):
        upsert_fact(
            standing,
            FACT_SALES,
            standing.read(FACT_SALES).withColumn("items_sold", raise_error("stopped")),
        )
    assert collect_warehouse_rows(standing) == rows_before


@pytest.mark.parametrize("by_month", [False, True])
def test_existing_tables_are_registered_in_new_namespace(spark, standing):
    reopened = Warehouse(spark, standing.root, f"{standing.namespace}_again").create()
    assert collect_warehouse_rows(reopened) == collect_warehouse_rows(standing)
    assert (
        spark.sql(f"SELECT * FROM {reopened.namespace}.fact_sales_monthly").count() == 3
    )


def test_root_path_supports_spaces_and_quotes(spark, tmp_path, namespace):
    warehouse = Warehouse(spark, str(tmp_path / "the shop's data"), namespace).create()
    warehouse.replace(DIM_REGION, make_df(spark, DIM_REGION.types, [(1, "North")]))
    assert collect_sorted_rows(warehouse.read(DIM_REGION)) == [(1, "North")]


def test_rejects_invalid_namespace_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, str(tmp_path), "a`b")


def test_batches_are_applied_atomically(spark, lake, standing):
    rows = [
        (2, 7, 5, *make_measures(20)),
        (1, 7, 5, *make_measures(10)),
        (3, 7, 5, *make_measures(30)),
        (3, 99, 5, *make_measures(None)),
    ]
    for _ in range(2):
        apply_fact_batches(
            lake, standing, DAY, make_df(spark, FACT_BATCHES.types, rows)
        )
        assert collect_sorted_rows(
            standing.read(FACT_SALES), "time_id", "items_sold"
        ) == [(2, 1), (4, 1), (7, 20)]
        assert (
            collect_sorted_rows(lake.read(REJECTED_BATCHES, DAY), "batch_id", "reasons")
            == [(3, "null_measure_rows,unknown_time_rows")] * 2
        )


def test_clustering_sorts_rows_and_keeps_each_month_in_one_file(
    spark, small, many_partitions
):
    rows = cluster_facts(spark, small).orderBy("file_no", "row_no").collect()
    assert [tuple(row)[:-2] for row in rows] == collect_sorted_rows(
        InputTableReader(spark, small).extract(FACT_SALES)
    )
    assert rows[-1].file_no == len({row.file_no for row in rows}) > 1
    assert len({(row.time_id, row.file_no) for row in rows}) == len(
        {row.time_id for row in rows}
    )


def test_clustering_sorts_facts_partitioned_by_month(spark, small, many_partitions):
    warehouse = seeded_warehouse(spark, small, FACTS, by_month=True)
    load.cluster_facts(warehouse)
    for fact in FACTS:
        keys_per_file = [
            pq.ParquetFile(path).read()[fact.key[1]].to_pylist()
            for path in get_parquet_mtimes(warehouse.folder(fact))
        ]
        assert len(keys_per_file) > 1 and all(
            keys == sorted(keys) for keys in keys_per_file
        )


def test_line_fact_is_unchanged_by_reload_or_rejected_load(spark, standing):
    valid_sales = prepare_for_join(
        snapshot(spark, [order("A")], [line("A"), line("A"), line("A", None)])
    )
    for _ in range(2):
        load_line_fact(standing, DAY, [DAY], lambda _: valid_sales)
    unknown_product_sales = prepare_for_join(
        snapshot(spark, [order("A")], [line("A", "NEVER LOADED")])
    )
    with pytest.raises(PySparkException, match="dim_product has no row"):
        load_line_fact(standing, DAY, [], lambda _: unknown_product_sales)
    foreign_keys = collect_sorted_rows(
        standing.read(FACT_LINES), "time_id", "region_id", "customer_key", "product_key"
    )
    assert foreign_keys == [(7, 5, 1, 1), (7, 5, 1, 1), (7, 5, 1, None)]


def test_line_fact_cleans_orders_once_and_samples_lines_once(spark, standing):
    raw = snapshot(spark, [order("A")], [line("A")])
    (orders_df, order_reads), (lines_df, line_reads) = map(with_read_counter, raw)
    load_line_fact(
        standing, DAY, [DAY], lambda _: prepare_for_join(Snapshot(orders_df, lines_df))
    )
    # Lines are scanned once each for the sample, the sales mart, the product dimension and the fact table.
    assert (order_reads.value, line_reads.value) == (1, 4)


@pytest.mark.parametrize("stored", [False, True])
def test_line_fact_deduplicates_orders_but_keeps_duplicate_and_incomplete_lines(
    spark, standing, stored
):
    orders = [
        order("A"),
        order("A", customer="C0"),
        order(None),
        order("B", customer=None),
    ]
    lines = [
        line("A"),
        line("A"),
        line("A", None, discount=None),
        line("A", ""),
        line("B"),
        line(None),
    ]
    sales = prepare_for_join(snapshot(spark, orders, lines))
    load_line_fact(standing, DAY, [DAY], lambda _: sales, stored)
    fact_rows = collect_sorted_rows(
        standing.read(FACT_LINES),
        "order_id",
        "customer_key",
        "product_key",
        "net_line_revenue",
    )
    assert fact_rows == [
        ("A", 1, 1, D(10)),
        ("A", 1, 2, D(10)),
        ("A", 1, 2, D(10)),
        ("A", 1, None, None),
    ]


def test_line_fact_reload_reads_earlier_snapshot_only_if_its_files_changed(
    spark, lake, standing
):
    earlier_date = date(2025, 6, 1)
    earlier_read_counters = []

    def write_orders(day, middle_order_date):
        orders = [
            order("FIRST", "2025-01-01"),
            order("A", middle_order_date),
            order("LAST", "2025-01-31"),
        ]
        lake.write(SILVER_ORDERS, day, snapshot(spark, orders, []).orders)

    def get_sales(day):
        dfs, read_counters = zip(*map(with_read_counter, read_silver(lake, day)))
        earlier_read_counters.extend(read_counters if day == earlier_date else [])
        return Snapshot(*dfs)

    for day in (earlier_date, DAY):
        write_orders(day, "2025-01-15")
        lake.write(SILVER_LINES, day, snapshot(spark, [], [line("A")]).lines)
    for _ in range(2):
        earlier_read_counters.clear()
        load_line_fact(standing, DAY, [earlier_date, DAY], get_sales)
    assert {counter.value for counter in earlier_read_counters} == {0}

    # Rewrite only the order files; the only effect on the product is its sale timestamp.
    write_orders(earlier_date, "2025-01-16")
    with pytest.raises(HistoryConflictError, match="dim_product"):
        load_line_fact(standing, DAY, [earlier_date, DAY], get_sales)
