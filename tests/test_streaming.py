"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import random
import threading

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    line,
    add_row_numbers,
    order,
    collect_sorted_rows,
    snapshot,
    write_file,
)
from tests.definitions import assert_matches_definition
from tillhouse.queries import streams
from tillhouse.schemas import BRONZE_LINES, BRONZE_ORDERS, RAW_LINES, RAW_ORDERS
from tillhouse.sources.delivery import LINES_FEED
from tillhouse.sources.tables import InputTableReader
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.intake import CsvFileIngestion
from tillhouse.streaming.products import TopProducts
from tillhouse.streaming.revenue import LineRevenue, SalesMonthly


def fail_after_first_commit(monkeypatch) -> None:
    """Fail a micro-batch after its first table merge, before Spark commits the batch."""
    original_merge = VersionedTable.merge
    first_call_lock = threading.Lock()

    def merge_then_fail(table, changes, step):
        if first_call_lock.acquire(blocking=False):
            original_merge(table, changes, step)
        raise RuntimeError("stopped midway")

    monkeypatch.setattr(VersionedTable, "merge", merge_then_fail)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_csv_intake", [RAW_ORDERS, RAW_LINES]),
        ("stream_silver_orders", [BRONZE_ORDERS]),
        ("stream_current_orders", [BRONZE_ORDERS]),
        ("stream_line_revenue", [BRONZE_ORDERS, BRONZE_LINES]),
        ("stream_sales_monthly", [BRONZE_ORDERS, BRONZE_LINES]),
        ("stream_top_products", [BRONZE_LINES]),
        ("stream_line_quality", [BRONZE_LINES]),
    ],
)
def test_out_of_order_stream_matches_batch_after_restart(
    spark, awkward, tmp_path, name, tables
):
    rng = random.Random(name)
    rows_by_table = generate_edge_case_tables()
    for table in tables:
        rng.shuffle(rows_by_table[table.name])
    if BRONZE_ORDERS not in tables:
        write_file(
            tmp_path / "bronze_orders.parquet",
            BRONZE_ORDERS,
            rows_by_table["bronze_orders"],
        )

    def ingest_batch(batch_index):
        for table in tables:
            write_file(
                tmp_path / f"{table.name}.parquet" / f"{batch_index}.parquet",
                table,
                rows_by_table[table.name][batch_index::3],
            )
        return getattr(streams, name)(spark, str(tmp_path), root=str(tmp_path / "job"))

    ingest_batch(0)
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="stopped midway"
    ):
        fail_after_first_commit(monkeypatch)
        ingest_batch(1)
    assert_matches_definition(ingest_batch(2), awkward, name)


@pytest.mark.parametrize(
    "query", [streams.stream_line_revenue, streams.stream_sales_monthly]
)
def test_lines_join_earliest_valid_record_of_late_arriving_order(
    spark, tmp_path, query
):
    write_file(tmp_path / "bronze_order_items.parquet", BRONZE_LINES, [line("A")])

    def ingest_and_get_regions(batch_index, *orders):
        write_file(
            tmp_path / "bronze_orders.parquet" / f"{batch_index}.parquet",
            BRONZE_ORDERS,
            orders,
        )
        return collect_sorted_rows(
            query(spark, str(tmp_path), root=str(tmp_path / "job")), "region"
        )

    assert ingest_and_get_regions(0) == []
    assert ingest_and_get_regions(1, (9, *order("A", region="West"))) == [("West",)]
    assert ingest_and_get_regions(
        2, (5, *order("A", region="East")), (1, *order("A", customer=None))
    ) == [("East",)]
    assert ingest_and_get_regions(
        3, (2, *order("A", region=None)), (7, *order("A"))
    ) == [("Unknown",)]


@pytest.mark.parametrize("job_type", [LineRevenue, SalesMonthly, TopProducts])
def test_micro_batch_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch, job_type
):
    monkeypatch.setattr(
        "tillhouse.sources.scratch.scratch_folder", lambda _: str(tmp_path / "job")
    )
    orders = [order(f"A{i}", f"2025-{1 + i % 12:02d}-15") for i in range(200)]
    write_file(
        tmp_path / "bronze_orders.parquet", BRONZE_ORDERS, add_row_numbers(orders)
    )
    reader = InputTableReader(spark, str(tmp_path))
    static_dfs, streaming_tables = (
        ([reader.read(BRONZE_ORDERS)], [])
        if job_type is TopProducts
        else ([], [BRONZE_ORDERS])
    )
    job = job_type(spark, str(tmp_path / "job"), *static_dfs, buckets=8)

    def ingest_batch(batch_index, lines):
        write_file(
            tmp_path / "bronze_order_items.parquet" / f"{batch_index}.parquet",
            BRONZE_LINES,
            lines,
        )
        job.start(
            *map(reader.stream, [*streaming_tables, BRONZE_LINES])
        ).awaitTermination()

    ingest_batch(0, [line(order_id) for order_id, *_ in orders])
    affected_partitions = {
        f"part={partition}"
        for partition in spark.sql("SELECT pmod(xxhash64('A0'), 8), 2025 * 12").first()
    }
    partition_files = (tmp_path / "job").rglob("part=*/*.parquet")
    unaffected_files = {
        path: path.read_bytes()
        for path in partition_files
        if path.parent.name not in affected_partitions
    }
    # Corrupt the other partitions for one micro-batch so that any attempt to read them fails.
    for path in unaffected_files:
        path.write_bytes(b"not Parquet")
    ingest_batch(1, [line("A0", quantity=5)])
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    quantity_col = "quantity" if job_type is LineRevenue else "items_sold"
    assert (
        len(unaffected_files) >= 7
        and job.read().groupBy().sum(quantity_col).first()[0] == 205
    )
    with pytest.raises(ValueError, match="8 buckets"):
        job_type(spark, job.root, *static_dfs, buckets=9)


def test_product_enters_top_ranks_when_higher_ranked_products_tie(spark, tmp_path):
    job = TopProducts(
        spark, str(tmp_path / "job"), snapshot(spark, [order("A")], []).orders
    )

    def ingest_and_get_top_products(batch_index, lines):
        write_file(
            tmp_path / "bronze_order_items.parquet" / f"{batch_index}.parquet",
            BRONZE_LINES,
            lines,
        )
        return {
            row.product_id
            for row in job.catch_up(
                InputTableReader(spark, str(tmp_path)).stream(BRONZE_LINES)
            ).collect()
        }

    assert "P1" not in ingest_and_get_top_products(
        0, [line("A", f"P{quantity}", quantity) for quantity in range(1, 12)]
    )
    assert "P1" in ingest_and_get_top_products(1, [line("A", "P10")])
    assert "P1" not in ingest_and_get_top_products(2, [line("A", "P10")])


def test_csv_files_are_ingested_once_with_continuous_row_numbers(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_csv(filename, text):
        (input_dir / filename).write_text(",".join(LINES_FEED.fields) + "\n" + text)
        job = CsvFileIngestion(spark, str(tmp_path / "job"), LINES_FEED)
        job.catch_up(job.watch(str(input_dir)))
        return job

    # The malformed records are synthetic test data.
    ingest_csv("b.csv", "A,1,P,1,1,0,2026-01-12\n\nA,2,P,two,1,0,2026-01-12\n")
    job = ingest_csv("a.csv", "cut short\nB,1,P,1,1,0,2026-01-12\n")
    assert collect_sorted_rows(job.read()) == [
        ("order_items", "a.csv", 1, 1, 1, 0),
        ("order_items", "b.csv", 2, 1, 0, 1),
    ]
    assert collect_sorted_rows(job.bronze.read(), "order_id") == [("A",), ("B",)]
    assert collect_sorted_rows(job.quarantine.read()) == [
        (4, "b.csv", 4, "A,2,P,two,1,0,2026-01-12", "value"),
        (6, "a.csv", 2, "cut short", "shape"),
    ]
