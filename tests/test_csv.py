"""Test CSV delivery parsing and snapshot landing. All malformed input is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal as D
from pathlib import Path

import pytest

from tests import worked_example
from tests.builders import (
    DAY,
    get_parquet_mtimes,
    make_df,
    line,
    add_row_numbers,
    order,
    collect_sorted_rows,
    snapshot,
)
from tillhouse.plans.bronze import (
    ingest_delivery,
    land_snapshots,
    read_landed_snapshots,
)
from tillhouse.plans.silver import bronze_to_silver
from tillhouse.schemas import BRONZE_ORDERS, RAW_LINE_FIELDS, SILVER_ORDERS
from tillhouse.session import override_conf
from tillhouse.sources.delivery import (
    LINES_FEED,
    ORDERS_FEED,
    InvalidDeliveryError,
    parse_numbered_text,
    read_csv_files,
)
from tillhouse.sources.headers import read_by_header
from tillhouse.sources.scratch import get_checkpoint_dir


def read_field(spark, feed, template, column, raw_values):
    """Substitute each raw value into the CSV template and map it to its parsed value, or "<problem>" on error."""
    raw_lines = add_row_numbers(
        ("a.csv", line_no, template.format(raw_value))
        for line_no, raw_value in enumerate(raw_values, 2)
    )
    records = (
        parse_numbered_text(feed, make_df(spark, RAW_LINE_FIELDS, raw_lines))
        .records()
        .orderBy("row_seq")
        .collect()
    )
    return {
        raw_value: f"<{row.problem}>" if row.problem else row[column]
        for raw_value, row in zip(raw_values, records, strict=True)
    }


def test_quoting_and_null_tokens(spark):
    expected = {
        '"a,""b"""': 'a,"b"',
        '""""': '"',
        " a ": " a ",
        '"a\\"': "a\\",
        "na": "na",
        "NA ": "NA ",
        '"' + 'x""' * 50_000 + '"': 'x"' * 50_000,
        **dict.fromkeys(
            ["", '""', "NA", '"NA"', "N/A", "n/a", "NULL", "null", "None", "NaN", "nan"]
        ),
        **dict.fromkeys(
            ['a"b', '"a"b', ' "a"', '"a" ', '"', '"""', "a,b", '"a\\"b"'], "<shape>"
        ),
    }
    assert (
        read_field(spark, LINES_FEED, "A,1,{},1,1,0,", "product_id", expected)
        == expected
    )


def test_integer_parsing(spark):
    invalid = [
        "2.5",
        "2.",
        ".0",
        "+2",
        " 2",
        "2e0",
        "two",
        "٢",
        "2147483648",
        "2\n",
        "2.0000000000000000000001",
    ]
    expected = {
        "2.0": 2,
        "-007.000": -7,
        '"3"': 3,
        "-2147483648": -(2**31),
        **dict.fromkeys(invalid, "<value>"),
    }
    assert (
        read_field(spark, LINES_FEED, "A,1,P,{},1,0,", "quantity", expected) == expected
    )


def test_decimal_parsing_rounds_half_away_from_zero_and_rejects_overflow(spark):
    expected = {
        "0.125": D("0.13"),
        "-0.125": D("-0.13"),
        "0.004" + "9" * 60: D("0.00"),
        "0" * 60 + "1": D(1),
        "99.994": D("99.99"),
        **dict.fromkeys(
            ["99.995", "1" * 50, '"0,5"', ".5", "1e-1", "Infinity"], "<value>"
        ),
    }
    assert (
        read_field(spark, LINES_FEED, "A,1,P,1,1,{},", "discount_pct", expected)
        == expected
    )


def test_timestamps_must_be_valid_and_match_exact_format(spark):
    valid = [
        "2024-02-29 23:59:59",
        "2025-03-30 02:30:00",
        "1582-10-10 00:00:00",
        "9999-12-31 00:00:00",
    ]
    invalid = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "2025-1-01 00:00:00",
        "2025-01-01",
    ]
    invalid += [
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00.5",
        "2025-01-01 00:00:00 ",
        "0000-01-01 00:00:00",
    ]
    expected = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid, "<value>"
    )
    assert (
        read_field(
            spark,
            ORDERS_FEED,
            "A,{},C,N,Card,Completed,EUR,2026-01-12",
            "order_ts",
            expected,
        )
        == expected
    )


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, many_partitions):
    line_counts = {"a.csv": 40, "b.csv": 900, "c.csv": 1, "d.csv": 300}
    expected = []
    for name, num_lines in line_counts.items():
        raw_lines = [
            "" if line_no % 50 == 0 else f"{name},{line_no},P,1,1,0,"
            for line_no in range(2, num_lines + 1)
        ]
        content = "".join(
            text + "\r\n" for text in [",".join(LINES_FEED.fields), *raw_lines]
        )
        (tmp_path / name).write_bytes(content.encode("utf-8-sig"))
        expected += [
            (name, line_no, line_no if text else None)
            for line_no, text in enumerate([None, *raw_lines], 1)
        ]
    with override_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        parsed = read_csv_files(spark, LINES_FEED, str(tmp_path))
    assert collect_sorted_rows(
        parsed.lines, "row_seq", "file_name", "line_no", "line_id"
    ) == add_row_numbers(expected)
    assert collect_sorted_rows(parsed.file_counts()) == [
        (name, 1 + num_lines // 50, num_lines - 1 - num_lines // 50, 0, 0)
        for name, num_lines in line_counts.items()
    ]


def test_landing_round_trip_is_lossless_except_for_empty_strings(spark, lake):
    rng = random.Random(3)
    fragments = [*',"\\\n\r \t#\0\x1a﻿  ', "\r\n", '""', "NA", "é", "\U0001f600", "x"]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(1, 4)))

    timestamps = [
        "2025-03-30 02:30:00.000001",
        "0999-01-01 00:00:00.5",
        "2025-01-01 00:00:00",
        None,
    ]
    orders = [
        order(
            random_text(),
            rng.choice(timestamps),
            random_text(),
            random_text(),
            None,
            random_text(),
        )
        for _ in range(500)
    ]
    lines = [
        line(random_text(), random_text(), -1, "-9999999999.99", None)
        for _ in range(500)
    ] + [line(*[None] * 6)] * 2
    raw = snapshot(spark, [*orders, order("")], lines)

    assert land_snapshots(lake, raw) == {
        "bronze_orders": 501,
        "bronze_order_items": 502,
    }
    expected = snapshot(spark, [*orders, order(None)], lines)
    assert [collect_sorted_rows(table) for table in read_landed_snapshots(lake)] == [
        collect_sorted_rows(table) for table in expected
    ]


def test_relanding_a_date_overwrites_only_that_partition(spark, lake):
    earlier_date = date(2025, 1, 12)
    land_snapshots(
        lake,
        snapshot(
            spark,
            [order("OLD", day=earlier_date), order("A")],
            [line("OLD", day=earlier_date), line("A")],
        ),
    )
    land_snapshots(lake, snapshot(spark, [order("B")], []))
    assert [
        collect_sorted_rows(table, "order_id") for table in read_landed_snapshots(lake)
    ] == [[("B",), ("OLD",)], [("OLD",)]]
    csv_text = "".join(
        path.read_text()
        for path in Path(lake.finished_folder(BRONZE_ORDERS, DAY)).glob("*.csv")
    )
    assert (
        "currency,ingestion_date\n1,B,2025-01-15 10:00:00,C1,North,Card,Completed,EUR,2026-01-12\n"
        in csv_text
    )


def test_silver_stage_preserves_landed_values(spark, lake):
    land_snapshots(
        lake,
        snapshot(
            spark,
            [order("A", region="NA", payment="two\nlines"), order("A")],
            [line("A")],
        ),
    )
    assert bronze_to_silver(spark, lake.root, DAY, strict=True) == {
        "silver_orders": (2, 1),
        "silver_order_items": (1, 1),
    }
    assert collect_sorted_rows(
        lake.read(SILVER_ORDERS, DAY), "region", "payment_method"
    ) == [("NA", "two\nlines")]


def test_landing_does_not_overwrite_delivery_for_same_date(spark, lake):
    worked_example.write_bronze_csv(lake)
    with pytest.raises(FileExistsError, match="no job has published"):
        land_snapshots(lake, snapshot(spark, [order("A")], [line("A")]))
    assert (
        Path(lake.snapshots(BRONZE_ORDERS).folder(DAY), "delivery.csv").read_text()
        == worked_example.ORDERS
    )


def write_delivery_files(delivery_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (delivery_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (delivery_dir / name).write_bytes(text.encode())
    return str(delivery_dir)


def reverse_columns(csv_text: str) -> str:
    return "".join(
        ",".join(record.split(",")[::-1]) + "\n" for record in csv_text.splitlines()
    )


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    header = ",".join(LINES_FEED.fields)
    extra_columns = ",".join(f"extra{i}" for i in range(40))
    files = {
        "b.csv": f'note,{header}\n"a ""b"",\nc",B,2.0,"two\nlines",NA,1.5,,\n,B,two,P,1,1,0,\n,B,3,P,1,1,0,,more\n',
        "a.csv": "\ufeff"
        + reverse_columns(f"{header}\nA,1, P ,1,1,0,2026-01-12\n").replace(
            "\n", "\r\n"
        ),
        "c.csv": f"{extra_columns},{header}\n{',' * 40}C,4\n",
    }
    parsed = read_by_header(spark, LINES_FEED, write_delivery_files(tmp_path, files))
    assert collect_sorted_rows(parsed.good_rows()) == [
        (2, "A", 1, " P ", 1, D(1), D(0), DAY),
        (4, "B", 2, "two\nlines", None, D("1.5"), None, None),
        (8, "C", 4, *[None] * 5),
    ]
    assert collect_sorted_rows(parsed.bad_lines(), "line_no", "problem") == [
        (3, "value"),
        (4, "shape"),
    ]


def test_delivery_with_missing_column_is_rejected_without_side_effects(
    spark, lake, tmp_path
):
    files = {
        "orders/1.csv": reverse_columns(worked_example.ORDERS),
        "order_items/1.csv": worked_example.LINES,
    }
    ingest_delivery(
        spark, write_delivery_files(tmp_path / "first", files), lake.root, DAY
    )
    files["order_items/2.csv"] = worked_example.LINES.replace("quantity", "units")
    with pytest.raises(InvalidDeliveryError, match="2.csv must name quantity"):
        ingest_delivery(
            spark, write_delivery_files(tmp_path / "second", files), lake.root, DAY
        )
    assert bronze_to_silver(spark, lake.root, DAY) == {
        "silver_orders": (10, 6),
        "silver_order_items": (12, 6),
    }
    assert collect_sorted_rows(lake.read(SILVER_ORDERS, DAY), "order_id", "region")[
        0
    ] == ("A1", "North")


def test_ingestion_handles_edge_case_rows_and_leaves_no_temp_parquet(
    spark, lake, tmp_path
):
    # Synthetic input covering duplicates, missing IDs, a null token, an invalid number and a header-only file.
    orders_header, lines_header = (
        ",".join(feed.fields) for feed in (ORDERS_FEED, LINES_FEED)
    )
    files = {
        "orders/1.csv": f"{orders_header}\nA,,C1\nA,,C1\n,,C2\nB,,NA\n",
        "orders/2.csv": f"{orders_header}\n",
        "order_items/1.csv": f"{lines_header}\nA,1\nA,1\n,2\nA,three\n",
    }
    mtimes_before = get_parquet_mtimes(get_checkpoint_dir(spark))
    ingest_delivery(
        spark, write_delivery_files(tmp_path / "delivery", files), lake.root, DAY
    )
    landed = read_landed_snapshots(lake, DAY)
    stored_orders = collect_sorted_rows(
        landed.orders, "row_seq", "order_id", "customer_id"
    )
    assert stored_orders == [
        (2, "A", "C1"),
        (3, "A", "C1"),
        (4, None, "C2"),
        (5, "B", None),
    ]
    assert collect_sorted_rows(landed.lines, "order_id", "line_id") == [
        ("A", 1),
        ("A", 1),
        (None, 2),
    ]
    assert collect_sorted_rows(
        lake.read(LINES_FEED.quarantine, DAY), "line_no", "raw_line", "problem"
    ) == [(5, "A,three", "value")]
    assert get_parquet_mtimes(get_checkpoint_dir(spark)) == mtimes_before


def test_silver_stage_resolves_delivered_columns_by_name(spark, lake):
    worked_example.write_bronze_csv(lake, lines=reverse_columns(worked_example.LINES))
    assert bronze_to_silver(spark, lake.root, DAY, strict=True)[
        "silver_order_items"
    ] == (12, 6)
