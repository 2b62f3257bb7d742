"""Change data capture (CDC) between consecutive full snapshots.

`snapshot_dates` lists the snapshot dates in order. It is passed in because a snapshot exists even if
cleaning drops all of its rows. Each window partition holds at most one row per snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.conditions import (
    all_matching_conditions,
    first_matching_condition,
)
from tillhouse.functions.money import total
from tillhouse.schemas import (
    NET_REVENUE_TYPE,
    ORDER_ATTRIBUTES,
    REGION_MONTH_KEY,
    SNAPSHOT_COLUMN,
    Table,
)


def offset_snapshot_date(
    snapshot_dates: Sequence[date], offset: int, date_column: str = SNAPSHOT_COLUMN
) -> Column:
    """Return the snapshot date `offset` positions from the one in `date_column`, or null if out of range."""
    dates = lit(list(snapshot_dates)).cast("array<date>")
    return get(dates, array_position(dates, col(date_column)).cast("int") - 1 + offset)


def _with_adjacent_states(
    orders: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return each clean order's `state`, its state in the previous snapshot (`before`) and presence in the next (`stays`)."""
    order_window = Window.partitionBy("order_id").orderBy(SNAPSHOT_COLUMN)
    order_states = orders.select(
        SNAPSHOT_COLUMN,
        "order_id",
        struct(*ORDER_ATTRIBUTES).alias("state"),
        offset_snapshot_date(snapshot_dates, -1).alias("previous_date"),
        offset_snapshot_date(snapshot_dates, 1).alias("next_date"),
    )
    return order_states.withColumns(
        {
            "before": when(
                lag(SNAPSHOT_COLUMN).over(order_window) == col("previous_date"),
                lag("state").over(order_window),
            ),
            "stays": lead(SNAPSHOT_COLUMN)
            .over(order_window)
            .eqNullSafe(col("next_date")),
        }
    )


def order_changes(orders: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Build a change feed of the clean orders added, changed or removed in each snapshot.

    A new order is marked `late` if it was placed before the previous snapshot, which should have included it.
    """
    is_new = isnull("before") & isnotnull("previous_date")
    is_changed = col("before") != col("state")
    change_conditions = {
        "late": is_new & expr("CAST(state.order_ts AS date) < previous_date"),
        "added": is_new,
        "changed": is_changed,
    }
    changed_attributes = all_matching_conditions(
        {
            name: expr(f"before.{name} IS DISTINCT FROM state.{name}")
            for name in ORDER_ATTRIBUTES
        }
    )

    def build_event(
        date_column: str,
        previous_date_column: str,
        change_type: Column,
        changed_columns: Column,
    ) -> Column:
        dates = col(date_column).alias(SNAPSHOT_COLUMN), col(
            previous_date_column
        ).alias("previous_date")
        return struct(
            *dates,
            change_type.alias("change_type"),
            changed_columns.alias("changed_columns"),
        )

    upsert_event = build_event(
        SNAPSHOT_COLUMN,
        "previous_date",
        first_matching_condition(change_conditions),
        when(is_changed, changed_attributes),
    )
    delete_event = build_event(
        "next_date",
        SNAPSHOT_COLUMN,
        when(~col("stays"), "removed"),
        lit(None).cast("string"),
    )
    return (
        _with_adjacent_states(orders, snapshot_dates)
        .select("order_id", inline(array(upsert_event, delete_event)))
        .filter("change_type IS NOT NULL")
        .select(
            SNAPSHOT_COLUMN,
            "order_id",
            "previous_date",
            "change_type",
            "changed_columns",
        )
    )


def version_changes(
    versions: DataFrame, orders: DataFrame, snapshot_date: date
) -> DataFrame:
    """Return the SCD Type 2 versions closed or opened by the next snapshot's clean `orders`.

    A version covers consecutive snapshots in which an order is unchanged. It is valid from `valid_from`
    (inclusive) to `valid_to` (exclusive), which is null for the current version. Unchanged orders produce no rows.
    """
    state = struct(*ORDER_ATTRIBUTES).alias("state")
    latest_version = max_by(
        struct(state, "version_no", "valid_from", "valid_to"), "version_no"
    ).alias("last")
    joined = (
        versions.groupBy("order_id")
        .agg(latest_version)
        .join(orders.select("order_id", state), "order_id", "full")
    )

    previous_state = when(isnull("last.valid_to"), col("last.state"))
    closed_version = col("last").withField("valid_to", lit(snapshot_date))
    new_version = struct(
        "state",
        expr("coalesce(last.version_no, 0) + 1 AS version_no"),
        lit(snapshot_date).alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
    )
    changes = array_compact(
        array(
            when(previous_state.isNotNull(), closed_version),
            when(isnotnull("state"), new_version),
        )
    )
    return (
        joined.filter(~previous_state.eqNullSafe(col("state")))
        .select("order_id", inline(changes))
        .select("order_id", "state.*", "version_no", "valid_from", "valid_to")
    )


def mart_restatements(
    sales_marts: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return region-months that were closed in one snapshot and whose measures changed in the next.

    Each mart row is added in its own snapshot and subtracted in the next, so the marts are computed
    only once and a month missing from either snapshot counts as 0 there.
    """
    signed_comparisons = array(
        struct(col(SNAPSHOT_COLUMN).alias("compared_on"), lit(1).alias("sign")),
        struct(
            offset_snapshot_date(snapshot_dates, 1).alias("compared_on"),
            lit(-1).alias("sign"),
        ),
    )
    return (
        sales_marts.select("*", inline(signed_comparisons))
        .withColumns(
            {
                SNAPSHOT_COLUMN: col("compared_on"),
                "previous_date": offset_snapshot_date(
                    snapshot_dates, -1, "compared_on"
                ),
            }
        )
        .filter("make_date(year, month, 1) < trunc(previous_date, 'month')")
        .groupBy(*REGION_MONTH_KEY, "previous_date")
        .agg(
            total(expr("if(sign < 0, net_revenue, 0)"), NET_REVENUE_TYPE).alias(
                "previous_net"
            ),
            total(expr("sign * orders_count")).alias("orders_change"),
            total(expr("sign * items_sold")).alias("items_change"),
            total(expr("sign * net_revenue"), NET_REVENUE_TYPE).alias("net_change"),
        )
        .filter("orders_change != 0 OR items_change != 0 OR net_change != 0")
    )


def diff_rows(
    existing: DataFrame,
    desired: DataFrame,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the inserts, updates and deletes (`is_deleted`) that turn `existing` into `desired`."""
    old = existing.select(*key_columns, struct(*value_columns).alias("old"))
    new = desired.select(*key_columns, struct(*value_columns).alias("new"))
    changes = old.join(new, list(key_columns), "full").filter(
        "old IS DISTINCT FROM new"
    )
    return changes.select(*key_columns, "new.*", isnull("new").alias("is_deleted"))


def latest_per_key(table: Table, order_by: Column | str, rows: DataFrame) -> DataFrame:
    """Deduplicate on the table's key, keeping the row with the highest `order_by` value."""
    latest = max_by(struct(*table.values), order_by)
    return (
        rows.groupBy(*table.key)
        .agg(latest.alias("latest"))
        .select(*table.key, "latest.*")
    )
