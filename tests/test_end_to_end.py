"""End-to-end pipeline tests on the worked example, including failure and resume scenarios."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal as D
from functools import partial
from itertools import islice
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, raise_error

from tests import worked_example
from tests.builders import (
    DAY,
    get_parquet_mtimes,
    line,
    order,
    collect_sorted_rows,
    snapshot,
)
from tillhouse.operators.marts import product_mart
from tillhouse.plans.end_to_end import (
    build_tables,
    reconcile,
    run_end_to_end,
    get_warehouse,
)
from tillhouse.plans.serving import publish_dashboard
from tillhouse.plans.silver import read_raw, read_silver
from tillhouse.quality.reconciliation import find_mismatches
from tillhouse.queries.sandbox import SimulatedFailure, FailingLake
from tillhouse.schemas import (
    DIM_REGION,
    DIM_TIME,
    FACT_PRODUCTS,
    FACT_SALES,
    PRODUCT_MART,
    SALES_MART,
    SILVER_LINES,
    SILVER_ORDERS,
)
from tillhouse.sources.delivery import ORDERS_FEED, InvalidDeliveryError, read_csv_files
from tillhouse.sources.lake import Lake, MissingSnapshotError
from tillhouse.sources.ledger import RunLedger
from tillhouse.sources.namespace import TableLocationConflictError


class TestWorkedExample:
    @pytest.fixture(scope="class")
    @staticmethod
    def lake(spark, tmp_path_factory):
        lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
        worked_example.write_bronze_csv(lake)
        return lake

    @pytest.fixture(scope="class", autouse=True)
    @staticmethod
    def report(spark, lake):
        return run_end_to_end(spark, lake.root, DAY, namespace="worked_example")

    @pytest.fixture
    def warehouse(self, lake):
        return get_warehouse(lake, "worked_example")

    def test_silver_deduplicates_to_first_complete_record_and_fills_categories(
        self, lake
    ):
        assert collect_sorted_rows(
            lake.read(SILVER_ORDERS, DAY), "order_id", "region", "payment_method"
        ) == [
            ("A1", "North", "Card"),
            ("A2", "North", "Unknown"),
            ("A3", "North", "Cash"),
            ("A4", "Unknown", "Wallet"),
            ("A5", "East", "Card"),
            ("A6", "West", "Card"),
        ]

    def test_silver_drops_invalid_lines_and_clamps_discounts(self, lake):
        assert collect_sorted_rows(
            lake.read(SILVER_LINES, DAY), "order_id", "line_id", "discount_pct"
        ) == [
            ("A1", 1, D("0.10")),
            ("A1", 2, D("0.00")),
            ("A2", 1, D("0.30")),
            ("A4", 1, D("0.00")),
            ("A4", 2, None),
            ("A5", 1, D("0.10")),
        ]

    def test_sales_mart_includes_cancelled_and_empty_orders_without_rounding(
        self, lake
    ):
        assert collect_sorted_rows(
            lake.read(SALES_MART, DAY), "region", "month", *SALES_MART.values
        ) == [
            ("East", 4, 1, D("10.05"), D("9.045"), 1, 9.045),
            ("North", 1, 4, D("138"), D("106"), 3, pytest.approx(106 / 3)),
            ("Unknown", 2, 23, D("121"), D("100"), 1, 100.0),
        ]

    def test_product_mart_keeps_ties_at_rank_cutoff(self, lake):
        january_df = product_mart(read_silver(lake, DAY), ranks=2).filter("month = 1")
        assert collect_sorted_rows(january_df, "rank_by_net_revenue", "product_id") == [
            (1, "P3"),
            (2, "P1"),
            (2, "P2"),
        ]

    def test_surrogate_keys_follow_natural_key_order(self, warehouse):
        assert collect_sorted_rows(warehouse.read(DIM_TIME)) == [
            (1, 2023, 1),
            (2, 2023, 2),
            (3, 2023, 4),
        ]
        assert collect_sorted_rows(warehouse.read(DIM_REGION)) == [
            (1, "East"),
            (2, "North"),
            (3, "Unknown"),
        ]

    def test_fact_rounds_half_cents_up(self, warehouse):
        assert collect_sorted_rows(
            warehouse.read(FACT_SALES), "time_id", "region_id", "net_revenue", "aov_net"
        ) == [
            (1, 2, D("106.00"), D("35.33")),
            (2, 3, D("100.00"), D("100.00")),
            (3, 1, D("9.05"), D("9.05")),
        ]

    def test_quality_checks_pass(self, report):
        assert [check.row_count for check in report.checks] == [
            3,
            3,
            3,
            6,
            0,
            0,
            0,
            0,
            0,
            0,
        ]

    def test_mom_growth_skips_missing_month(self, report):
        assert [tuple(row) for row in report.reports["mom_growth"].collect()] == [
            (2023, 1, D("106.00"), None, None),
            (2023, 2, D("100.00"), D("106.00"), D("-0.0566")),
            (2023, 4, D("9.05"), D("100.00"), D("-0.9095")),
        ]

    def test_reports_are_written_to_parquet(self, spark, lake, report):
        assert len(report.reports) == 5
        for name, df in report.reports.items():
            assert collect_sorted_rows(
                spark.read.parquet(f"{lake.root}/reports/{name}"), *df.columns
            ) == collect_sorted_rows(df)

    def test_reconciliation_detects_missing_units(self, lake, warehouse):
        totals_df = reconcile(lake, warehouse, DAY, read_raw(lake, DAY))
        assert find_mismatches(totals_df) == []
        tampered_df = totals_df.withColumn(
            "items_sold", expr("items_sold - int(stage = 'gold')")
        )
        assert find_mismatches(tampered_df) == [
            "items_sold is 27 in gold but 28 in silver"
        ]

    def test_rejects_namespace_registered_to_another_lake(
        self, spark, warehouse, tmp_path
    ):
        rows_before = [collect_sorted_rows(table) for table in warehouse.star()]
        other_lake = Lake(spark, str(tmp_path))
        worked_example.write_bronze_csv(
            other_lake, orders=worked_example.ORDERS.replace("North", "South")
        )
        with pytest.raises(TableLocationConflictError):
            run_end_to_end(spark, other_lake.root, DAY, namespace="worked_example")
        assert [collect_sorted_rows(table) for table in warehouse.star()] == rows_before

    def test_rerun_is_idempotent(self, spark, lake, warehouse):
        rows_before = [collect_sorted_rows(table) for table in warehouse.star()]
        rerun_report = run_end_to_end(spark, lake.root, DAY, namespace="worked_example")
        assert {output.attempt for output in rerun_report.outputs} == {1}
        assert [collect_sorted_rows(table) for table in warehouse.star()] == rows_before


def test_stage_failure_aborts_run(spark, lake, namespace):
    worked_example.write_bronze_csv(
        lake, orders=worked_example.ORDERS + "A9,cut short\n"
    )
    with pytest.raises(InvalidDeliveryError, match="1 malformed lines in orders"):
        run_end_to_end(spark, lake.root, DAY, namespace=namespace, strict=True)
    assert collect_sorted_rows(
        lake.read(ORDERS_FEED.quarantine, DAY),
        "file_name",
        "line_no",
        "raw_line",
        "problem",
    ) == [("delivery.csv", 12, "A9,cut short", "shape")]
    with pytest.raises(MissingSnapshotError):
        lake.read(SILVER_ORDERS, DAY)


@pytest.mark.parametrize(
    ("more_lines", "attempt", "lines"),
    [("", 2, 6), ("A6,1,P1,1,1.00,0,2026-01-12\n", 1, 7)],
)
def test_failed_run_resumes_unless_delivery_changed(
    spark, lake, namespace, more_lines, attempt, lines
):
    worked_example.write_bronze_csv(lake)
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(SimulatedFailure):
        monkeypatch.setattr(
            "tillhouse.plans.end_to_end.Lake", lambda *_: FailingLake(lake, SALES_MART)
        )
        run_end_to_end(spark, lake.root, DAY, namespace=namespace)
    if more_lines:
        worked_example.write_bronze_csv(lake, lines=worked_example.LINES + more_lines)
    assert (
        run_end_to_end(spark, lake.root, DAY, namespace=namespace).outputs[-1].attempt
        == attempt
    )
    assert lake.read(SILVER_LINES, DAY).count() == lines


@pytest.mark.parametrize("passed", [False, True])
def test_rerun_after_failure_picks_up_same_size_file_correction(
    spark, lake, namespace, passed
):
    def read_delivery(feed):
        return read_csv_files(spark, feed, lake.snapshots(feed.bronze).folder(DAY))

    run_pipeline = partial(
        run_end_to_end,
        spark,
        lake.root,
        DAY,
        read_delivery if passed else None,
        namespace,
    )
    worked_example.write_bronze_csv(lake)
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(SimulatedFailure):
        monkeypatch.setattr(
            "tillhouse.plans.end_to_end.Lake", lambda *_: FailingLake(lake, SALES_MART)
        )
        run_pipeline()
    with pytest.raises(MissingSnapshotError, match="not finished"):
        publish_dashboard(spark, lake.root, DAY, namespace)
    worked_example.write_bronze_csv(
        lake, lines=worked_example.LINES.replace("10.05", "90.00")
    )
    assert run_pipeline().reports["revenue_by_month"].collect()[-1].net_revenue == D(
        "81.00"
    )


class FailingProductMartLake(Lake):
    def write(self, table, day, df):
        if table is PRODUCT_MART:
            df = df.withColumn("items_sold", raise_error("the disk is full"))
        return super().write(table, day, df)


class TestResuming:
    @pytest.fixture
    def raw(self, spark):
        return snapshot(
            spark,
            [order("A"), order("B", region="East")],
            [line("A"), line("B", "P2", 3)],
        )

    def test_skips_completed_tables_and_rebuilds_partially_written_table(
        self, spark, lake, warehouse, raw
    ):
        failing_lake = FailingProductMartLake(spark, lake.root)
        with pytest.raises(PySparkException, match="the disk is full"):
            list(
                build_tables(
                    failing_lake, warehouse, DAY, lambda: raw, RunLedger(lake, DAY)
                )
            )
        assert lake.dates(SALES_MART) == [DAY] and lake.dates(PRODUCT_MART) == []
        completed_mtimes = get_parquet_mtimes(
            lake.root + "/silver"
        ) | get_parquet_mtimes(lake.snapshots(SALES_MART).root)

        outputs = build_tables(
            lake,
            warehouse,
            DAY,
            lambda: pytest.fail("raw rows were read"),
            RunLedger(lake, DAY),
        )
        assert [output.attempt for output in outputs] == [1, 1, 1, 2, 2, 2, 2, 2]
        assert completed_mtimes.items() <= get_parquet_mtimes(lake.root).items()
        assert collect_sorted_rows(
            warehouse.read(FACT_PRODUCTS), "product_id", "items_sold"
        ) == [("P1", 1), ("P2", 3)]

    def test_rebuilds_modified_table_and_downstream_tables(self, lake, warehouse, raw):
        def build_and_get_attempts(num_tables):
            outputs = build_tables(
                lake, warehouse, DAY, lambda: raw, RunLedger(lake, DAY)
            )
            return [output.attempt for output in islice(outputs, num_tables)]

        assert build_and_get_attempts(3) == [1, 1, 1]
        lake.write(SILVER_LINES, DAY, raw.lines.filter("order_id = 'A'"))
        assert build_and_get_attempts(2) == [1, 2]
        assert build_and_get_attempts(3) == [1, 2, 3]

    def test_ledger_discards_progress_on_truncated_record_fresh_start_or_close(
        self, lake, raw
    ):
        lake.write(SILVER_LINES, DAY, raw.lines)
        folder = lake.finished_folder(SILVER_LINES, DAY)
        RunLedger(lake, DAY).record("lines", folder)
        assert RunLedger(lake, DAY).finished("lines", folder).attempt == 1

        Path(
            lake.root, f"runs/ingestion_date={DAY}/attempt-000002/lines.json"
        ).write_text('{"table_na')
        assert RunLedger(lake, DAY).finished("lines", folder) is None

        RunLedger(lake, DAY).record("lines", folder)
        fresh_ledger = RunLedger(lake, DAY, fresh=True)
        assert (fresh_ledger.attempt, fresh_ledger.finished("lines", folder)) == (
            1,
            None,
        )
        fresh_ledger.record("lines", folder)
        fresh_ledger.close()
        assert RunLedger(lake, DAY).finished("lines", folder) is None
