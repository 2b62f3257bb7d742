"""Small input tables with many edge cases. All rows, including the corrupted text, are synthetic test data.

Values are sampled from small pools so that ties, half cents, duplicates and orders missing from later snapshots
are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal

from tests.builders import DAY, line, add_row_numbers, order

DAYS = (date(2024, 3, 1), date(2024, 12, 31), date(2025, 6, 1), DAY, date(2026, 2, 1))
DAY_WITHOUT_CLEAN_ORDERS = date(2025, 3, 1)
DAY_WITHOUT_ORDERS = date(2025, 9, 1)

REGIONS = (
    "North",
    "North",
    "North ",
    "north",
    "South",
    None,
    "Unknown",
    "",
    "Süd",
    "Süd",
    "￮",
    "\U0001f600",
)
PAYMENTS = (
    "Card",
    "Card",
    " cASH ",
    "\tCash",
    None,
    "NA",
    'a,"b"\\\r\nc',
    "UnKnown",
    "Wallet",
)
STATUSES = (
    "Completed",
    "Completed",
    "Cancelled",
    "Returned",
    "completed",
    "Pending",
    None,
)
CUSTOMERS = (
    "GUEST",
    "GUEST",
    "GUEST",
    "",
    "c1",
    "C1 ",
    None,
    *(f"C{i}" for i in range(14)),
)
PRODUCTS = (
    *["P1"] * 8,
    *["P2", "P3", "P4"] * 5,
    "P1 ",
    "p1",
    "",
    None,
    *(f"Q{i}" for i in range(14)),
)
TIMES = (
    "2023-12-31 23:59:59.999999",
    "2024-01-01 00:00:00",
    "2024-02-29 12:00:00",
    "2024-12-31 00:00:00",
    "2025-01-01 08:00:00",
    "2025-01-07 08:00:00",
    "2025-01-08 08:00:00.5",
    "2025-01-28 08:00:00",
    "2025-01-29 08:00:00",
    "2025-03-30 02:30:00",
    "2025-09-15 09:00:00",
    "2025-11-02 01:30:00",
    "2026-03-01 00:00:00",
    None,
)
QUANTITIES = (1, 1, 1, 1, 1, 2, 2, 3, 7, 480, 0, -1, None)
PRICES = (
    *["10.00"] * 6,
    "10.05",
    "10.05",
    "0.01",
    "30.00",
    "30.01",
    "3.33",
    "987654321.99",
    "0.00",
    "-4.00",
    None,
)
DISCOUNTS = (
    *["0.00"] * 5,
    "0.10",
    "0.10",
    "0.30",
    "0.31",
    "0.50",
    "0.51",
    "1.50",
    "-0.05",
    None,
)

BROKEN_FIELDS = (
    'a"b',
    '"a"b',
    '"',
    '""',
    '""""',
    ' "a"',
    "a,b",
    "two",
    "1.5",
    "1.",
    ".5",
    "+1",
    "1e2",
    " 1",
    "١",
)
ODD_FIELDS = (
    "NA",
    '"NA"',
    "na",
    "nan",
    "2.000",
    "-0",
    "007",
    "19.995",
    "-0.005",
    "99.995",
    "2147483648",
    "a\\",
)
ODD_TIMES = (
    "2025-02-30",
    "2025-1-05",
    "2025-01-05 24:00:00",
    "2025-01-05T10:00:00",
    "2025-01-05 10:00:00.5",
)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    orders, lines = _generate_snapshots(rng)
    return {
        "bronze_orders": add_row_numbers(orders),
        "bronze_order_items": lines,
        "orders_csv": _to_csv_lines(rng, orders),
        "order_items_csv": _to_csv_lines(rng, lines),
        **_generate_warehouse_tables(rng),
    }


def _generate_snapshots(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def generate_header() -> list:
        return [
            rng.choice(pool) for pool in (TIMES, CUSTOMERS, REGIONS, PAYMENTS, STATUSES)
        ]

    def generate_line_items() -> list[list]:
        pools = PRODUCTS, QUANTITIES, PRICES, DISCOUNTS, (1, 2, 3, 4, None)
        sampled_items = [
            [rng.choice(pool) for pool in pools]
            for _ in range(rng.choice((0, 1, 2, 4, 8, 20)))
        ]
        return sampled_items + sampled_items[: rng.choice((0, 0, 2))]

    orders, lines = [], []
    for order_id in (*(f"A{i}" for i in range(90)), "a1", "A1 ", "", None):
        header, items = generate_header(), generate_line_items()
        for day in DAYS:
            if rng.random() < 0.2:
                field_index = rng.randrange(len(header))
                header[field_index] = generate_header()[field_index]
            if rng.random() < 0.85:
                versions = rng.choice(
                    (
                        [header],
                        [header],
                        [header],
                        [header, header],
                        [generate_header(), header, generate_header()],
                    )
                )
                orders += [order(order_id, *version, day=day) for version in versions]
            lines += [line(order_id, *item, day=day) for item in items]
    orders += [
        order("A1", customer=None, day=DAY_WITHOUT_CLEAN_ORDERS),
        order("NO-LINES", region="Quiet"),
    ]
    orders += [
        order("NO-NET", "2024-11-05 10:00:00"),
        order("AFTER-NO-NET", "2025-11-05 10:00:00"),
    ]
    lines += [line("NO-NET", discount=None), line("AFTER-NO-NET"), line("ORD-99999999")]
    lines += [
        line("A1", day=DAY_WITHOUT_CLEAN_ORDERS),
        line("A1", day=DAY_WITHOUT_ORDERS),
    ]
    rng.shuffle(orders)
    rng.shuffle(lines)
    return orders, lines


def _to_csv_lines(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    def format_field(value: object) -> str:
        if rng.random() < 0.03:
            return rng.choice(BROKEN_FIELDS + ODD_FIELDS + ODD_TIMES)
        if isinstance(value, datetime):
            value = value.replace(microsecond=0)
        text = "" if value is None else str(value).replace("\r\n", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if '"' in text or rng.random() < 0.2
            else text
        )

    csv_lines = [",".join(map(format_field, row)) for row in rows] + [
        "",
        " ",
        ",",
        "order_id,order_ts",
    ]
    rng.shuffle(csv_lines)
    records = [
        (f"part_{i // 150}.csv", i % 150 + 1, text) for i, text in enumerate(csv_lines)
    ]
    return add_row_numbers([*records, ("unused.csv", 1, "﻿order_id")])


def _generate_warehouse_tables(rng: random.Random) -> dict[str, list[tuple]]:
    months = [(9, 2024, 1), (2, 2025, 1), (4, 2019, 5), (7, 2024, 11)]
    regions = [(3, "North"), (8, "North "), (1, "Retired"), (5, "")]

    def generate_measures() -> tuple:
        return (
            rng.randint(-1, 5),
            rng.randint(-2, 20),
            *(Decimal(rng.randint(-2000, 9999)) / 100 for _ in range(3)),
        )

    def generate_batch_row(batch_id: int) -> tuple:
        row = [
            rng.choice((*[2, 4, 7, 9] * 5, 99)),
            rng.choice((*[1, 3, 5, 8] * 5, 99)),
            *generate_measures(),
        ]
        return batch_id, *(None if rng.random() < 0.02 else value for value in row)

    return {
        "wh_dim_time": months,
        "wh_dim_region": regions,
        "wh_fact_sales": [
            (time_id, region_id, *generate_measures())
            for time_id in (2, 4, 9, 10, 77)
            for region_id in (1, 3, 8, 66)
        ],
        "wh_fact_top_products": [
            (
                time_id,
                product,
                3,
                Decimal("-1.50"),
                1,
            )
            for time_id in (2, 4, 7, 10, 77)
            for product in ("P1", "P1 ", "GONE")
        ],
        "fact_sales_batches": [
            generate_batch_row(rng.randint(-3, 40)) for _ in range(130)
        ],
    }
