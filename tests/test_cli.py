from __future__ import annotations

from decimal import Decimal as D

import pytest

from tests import worked_example
from tests.builders import DAY, write_tables
from tillhouse.cli import main
from tillhouse.plans.history import order_history_table
from tillhouse.schemas import BRONZE_ORDERS
from tillhouse.sources.delivery import FEEDS
from tillhouse.sources.lake import Lake


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a helper that runs a CLI command with isolated session config and returns its stdout."""
    monkeypatch.setattr("tillhouse.cli.build_session", spark.newSession)

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_named_query_runs_on_selected_snapshot(spark, run, small, tmp_path):
    assert "mom_growth: The change in net revenue" in run("queries")
    run(
        "query",
        "silver_orders",
        "--tables",
        small,
        "--snapshot",
        "2024-01-12",
        "--output",
        tmp_path / "out",
    )
    assert {
        str(row.ingestion_date)
        for row in spark.read.parquet(str(tmp_path / "out")).collect()
    } == {"2024-01-12"}
    with pytest.raises(SystemExit, match="single snapshot"):
        run("query", "bronze_profile", "--tables", small, "--snapshot", DAY)


def test_check_fails_after_restatement_with_negative_value(
    run, lake, namespace, tmp_path
):
    common_args = ("--root", lake.root, "--namespace", namespace)
    worked_example.write_bronze_csv(lake)
    stdout = run("run", *common_args, "--date", DAY)
    assert "-0.9095" in stdout and "|items_sold |2023|1    |P1" in stdout
    tables_dir = write_tables(
        tmp_path / "tables", fact_sales_batches=[(1, 1, 1, 1, -5, D(1), D(1), D(1))]
    )
    run("restate", *common_args, "--date", DAY, "--tables", tables_dir)
    assert main(["check", *common_args]) == 1


def test_streaming_commands_process_each_file_exactly_once(run, lake, small, tmp_path):
    worked_example.write_bronze_csv(lake)
    inbox = lake.snapshots(BRONZE_ORDERS).folder(DAY)
    commands = (
        ("intake", "--root", lake.root, "--feed", "orders", "--inbox", inbox),
        (
            "query",
            "stream_line_quality",
            "--tables",
            small,
            "--state",
            tmp_path / "state",
        ),
    )
    first_outputs, second_outputs = (
        [run(*command) for command in commands] for _ in range(2)
    )
    assert "delivery.csv" in first_outputs[0]
    assert first_outputs == second_outputs


def test_ingested_rows_reach_silver_and_session_is_tuned_to_input_size(
    spark, run, lake, tmp_path, monkeypatch
):
    source_lake = Lake(spark, str(tmp_path / "shop"))
    input_sizes = []
    worked_example.write_bronze_csv(source_lake)
    monkeypatch.setattr(
        "tillhouse.cli.fit_to_input", lambda _, size: input_sizes.append(size)
    )
    for feed in FEEDS:
        run(
            "intake",
            "--root",
            lake.root,
            "--feed",
            feed.name,
            "--inbox",
            source_lake.snapshots(feed.bronze).folder(DAY),
        )
    assert "silver_order_items: RowCounts(before=12, after=6)" in run(
        "silver", "--root", lake.root, "--date", DAY
    )
    run("gold", "--root", lake.root, "--date", DAY)
    assert all(input_sizes) and input_sizes[-1] == lake.files.size(
        f"{lake.root}/silver"
    )
