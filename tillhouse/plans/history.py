"""Incremental loads for tables built by applying snapshots in date order.

Each snapshot is one commit, versioned by its date. The commit both applies the changes and marks the
snapshot as processed, so a restart resumes from the first missing date and reruns are idempotent.
Snapshots that arrive out of order or change after being applied are rejected, because loading them would
alter keys and change dates that downstream consumers already rely on.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from tillhouse.operators.changes import latest_per_key, diff_rows, version_changes
from tillhouse.operators.dimensions import (
    customer_profiles,
    merge_profiles,
    product_profiles,
)
from tillhouse.operators.marts import product_month_totals
from tillhouse.schemas import (
    MONTH_COLUMNS,
    NET_REVENUE_TYPE,
    ORDER_ATTRIBUTES,
    ORDER_FIELDS,
    Snapshot,
    Table,
)
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.identity import (
    compute_content_digest,
    compute_source_fingerprint,
)
from tillhouse.sources.scratch import stage
from tillhouse.sources.versioned import VersionedTable

# Readers that return the cleaned rows for a snapshot date, for example `partial(read_silver, lake)`.
SalesReader = Callable[[date], Snapshot]
RowsReader = Callable[[date], DataFrame]

_SEEN_DATE_FIELDS = {"first_seen": "date", "last_seen": "date"}

DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_key": "bigint",
        "customer_id": "string",
        **_SEEN_DATE_FIELDS,
        "orders_count": "bigint",
        "first_order_ts": "timestamp_ntz",
        "region": "string",
    },
    ("customer_id",),
)
DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_key": "bigint",
        "product_id": "string",
        **_SEEN_DATE_FIELDS,
        "first_sold_ts": "timestamp_ntz",
        "last_sold_ts": "timestamp_ntz",
        "latest_price": "decimal(12,2)",
    },
    ("product_id",),
)
PRODUCT_TOTALS = Table(
    "product_month_totals",
    {
        "product_id": "string",
        "year": "int",
        "month": "int",
        "items_sold": "bigint",
        "net_revenue": NET_REVENUE_TYPE,
        "last_changed": "date",
        "is_deleted": "boolean",
    },
    ("product_id", *MONTH_COLUMNS),
)
ORDER_HISTORY = Table(
    "order_history",
    {
        **{name: ORDER_FIELDS[name] for name in ("order_id", *ORDER_ATTRIBUTES)},
        "version_no": "int",
        "valid_from": "date",
        "valid_to": "date",
    },
    ("order_id", "version_no"),
)


class HistoryConflictError(ValueError):
    """The input snapshots conflict with those already applied. The table must be rebuilt in a new folder."""


def _date_to_step(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def applied_dates(table: VersionedTable) -> list[date]:
    """Return the snapshot dates already committed to the table."""
    return [date.fromisoformat(f"{step:08d}") for step in table.steps()]


def _iter_pending_snapshots(
    table: VersionedTable,
    days: Sequence[date],
    rows_of: RowsReader,
    source_of: RowsReader | None = None,
) -> Iterator[tuple[date, DataFrame]]:
    """Verify that applied snapshots are unchanged, then yield each pending date and its rows in date order."""
    rows_of = cache(rows_of)
    source_of = source_of or rows_of
    applied = applied_dates(table)
    pending = sorted(set(days).difference(applied))
    if applied and pending and pending[0] < applied[-1]:
        raise HistoryConflictError(
            f"{pending[0]} arrived after {applied[-1]}; rebuild {table.folder} elsewhere"
        )
    for day in sorted(set(days).intersection(applied)):
        if not _InputFingerprint(table, day).matches(
            source_of(day), partial(rows_of, day)
        ):
            raise HistoryConflictError(
                f"{day} has changed since it was applied; rebuild {table.folder} elsewhere"
            )
    for day in pending:
        yield day, _InputFingerprint(table, day).take(source_of(day), rows_of(day))


class _InputFingerprint:
    """Tracks a table's input for one snapshot: a source file fingerprint and a digest of the derived rows."""

    def __init__(self, table: VersionedTable, day: date):
        self._folder = f"{table.folder}/_inputs/{day}"
        self._files = HadoopFileSystem(table.spark, self._folder)

    def take(self, source_df: DataFrame, df: DataFrame) -> DataFrame:
        fingerprint = compute_source_fingerprint(source_df)
        staged_df = stage(df)
        self._write(fingerprint, compute_content_digest(staged_df))
        return staged_df

    def matches(
        self, source_df: DataFrame, compute_rows: Callable[[], DataFrame]
    ) -> bool:
        """Return whether the input is unchanged. Skips the row scan when the source file fingerprint matches."""
        contents = (
            self._files.read_text(f"{self._folder}/{name}")
            for name in reversed(self._files.names(self._folder))
        )
        stored_fingerprint, stored_digest = json.loads(
            next(filter(None, contents), "[null, null]")
        )
        fingerprint = compute_source_fingerprint(source_df)
        if fingerprint and fingerprint == stored_fingerprint:
            return True
        if (
            digest_matches := compute_content_digest(compute_rows()) == stored_digest
        ) and fingerprint:
            self._write(fingerprint, stored_digest)
        return digest_matches

    def _write(self, fingerprint: str | None, digest: str) -> None:
        sequence_number = len(self._files.names(self._folder))
        self._files.write_text(
            f"{self._folder}/{sequence_number:06d}.json",
            json.dumps([fingerprint, digest]),
        )


def load_customers(
    spark: SparkSession,
    root: str,
    days: Sequence[date],
    orders_of: RowsReader,
    source_of: RowsReader | None = None,
) -> DataFrame:
    """Incrementally load the customer dimension through the latest of `days` and return it.

    If `orders_of` returns a scratch copy, pass the original reader as `source_of` for file-based change detection.
    """
    dimension = VersionedTable(spark, root, DIM_CUSTOMER)
    return _load_dimension(
        dimension,
        "customer_key",
        days,
        lambda day: customer_profiles(orders_of(day)),
        source_of,
    )


def load_products(
    spark: SparkSession,
    root: str,
    days: Sequence[date],
    sales_of: SalesReader,
    source_of: RowsReader | None = None,
    hot_orders: Mapping[date, Sequence] | None = None,
) -> DataFrame:
    """Incrementally load the product dimension through the latest of `days` and return it.

    See `load_customers` for `source_of`. Hot key sampling is skipped for dates in `hot_orders`.
    """

    def profiles_of(day: date) -> DataFrame:
        return product_profiles(sales_of(day), (hot_orders or {}).get(day))

    return _load_dimension(
        VersionedTable(spark, root, DIM_PRODUCT),
        "product_key",
        days,
        profiles_of,
        source_of,
    )


def _load_dimension(
    dimension: VersionedTable,
    surrogate_key: str,
    days: Sequence[date],
    profiles_of: RowsReader,
    source_of: RowsReader | None,
) -> DataFrame:
    # A full snapshot updates nearly every row, so each commit overwrites the entire dimension.
    for day, profiles in _iter_pending_snapshots(
        dimension, days, profiles_of, source_of
    ):
        dimension.replace(
            merge_profiles(dimension.table, surrogate_key, dimension.read(), profiles),
            _date_to_step(day),
        )
    return dimension.read()


def product_totals_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the totals change log. Reads keep the latest row per key, which may be an `is_deleted` tombstone."""
    return VersionedTable(
        spark,
        root,
        PRODUCT_TOTALS,
        partial(latest_per_key, PRODUCT_TOTALS, "last_changed"),
    )


def update_product_totals(
    spark: SparkSession, root: str, days: Sequence[date], sales_of: SalesReader
) -> DataFrame:
    """Incrementally update the monthly product totals through the latest of `days` and return them.

    Closed months rarely change, so each snapshot writes only its inserts, updates and deletes.
    """
    totals = product_totals_table(spark, root)

    def read_active_totals() -> DataFrame:
        return totals.read().filter("NOT is_deleted").drop("is_deleted")

    for day, new_totals in _iter_pending_snapshots(
        totals, days, lambda day: product_month_totals(sales_of(day))
    ):
        changes = diff_rows(
            read_active_totals(),
            new_totals,
            PRODUCT_TOTALS.key,
            ["items_sold", "net_revenue"],
        )
        totals.merge(changes.withColumn("last_changed", lit(day)), _date_to_step(day))
    return read_active_totals()


def order_history_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the order history table. Closed versions are stored twice; reads keep the row with `valid_to` set."""
    return VersionedTable(
        spark,
        root,
        ORDER_HISTORY,
        partial(latest_per_key, ORDER_HISTORY, struct("valid_to")),
    )


def update_order_history(
    spark: SparkSession, root: str, days: Sequence[date], orders_of: RowsReader
) -> DataFrame:
    """Incrementally update the SCD Type 2 order history through the latest of `days` and return it.

    Each snapshot is compared with the history table rather than earlier snapshots, and only newly opened
    or closed versions are written.
    """
    history = order_history_table(spark, root)
    for day, orders in _iter_pending_snapshots(
        history, days, lambda day: orders_of(day).select("order_id", *ORDER_ATTRIBUTES)
    ):
        history.merge(version_changes(history.read(), orders, day), _date_to_step(day))
    return history.read()
