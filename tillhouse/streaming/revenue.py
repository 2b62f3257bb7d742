"""Revenue computed from streams of orders and order lines, regardless of which arrives first.

A stream-stream join cannot retract emitted rows, but a late-arriving duplicate with a lower `row_seq` may
change an order's region or month. The two streams are therefore unioned, and each micro-batch
recomputes only the affected orders. State is partitioned by a hash bucket of the order ID, so only
those orders' buckets are read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by

from tillhouse.functions.money import line_gross, line_net, sum_columns
from tillhouse.operators.changes import latest_per_key
from tillhouse.operators.cleaning import (
    drop_missing_required,
    fill_unknown,
    valid_lines,
)
from tillhouse.operators.joins import append_rows, salted_join
from tillhouse.operators.marts import (
    ORDER_MEASURES,
    finalize_sales_mart,
    roll_up_order_totals,
    with_calendar,
    with_line_revenue,
)
from tillhouse.schemas import (
    GROSS_REVENUE_TYPE,
    LINE_FIELDS,
    NET_REVENUE_TYPE,
    ORDER_KEY,
    PRICED_LINES,
    REGION_MONTH_KEY,
    SNAPSHOT_COLUMN,
    Table,
)
from tillhouse.sources.scratch import checkpoint, stage
from tillhouse.streaming.job import (
    ORDER_BUCKETS,
    StreamJob,
    make_partition_filter,
    make_key_filter,
)

_REGION_MONTH_FIELDS = {"region": "string", "year": "int", "month": "int"}
_MEASURE_FIELDS = {
    "line_count": "bigint",
    "items_sold": "bigint",
    "gross_revenue": GROSS_REVENUE_TYPE,
    "net_revenue": NET_REVENUE_TYPE,
}

# row_seq identifies the order record that supplied the region and month. It is null until the order arrives.
ORDER_REGION_MONTHS = Table(
    "order_places",
    {
        SNAPSHOT_COLUMN: "date",
        "order_id": "string",
        "row_seq": "bigint",
        **_REGION_MONTH_FIELDS,
    },
    ORDER_KEY,
)
ENRICHED_LINES = Table(
    "priced_lines",
    {**PRICED_LINES.types, "row_seq": "bigint", "replaced_row_seq": "bigint"},
)
ORDER_TOTALS = Table(
    "order_totals", {**ORDER_REGION_MONTHS.types, **_MEASURE_FIELDS}, ORDER_KEY
)
REGION_MONTHLY_TOTALS = Table(
    "sales_monthly_by_region",
    {
        SNAPSHOT_COLUMN: "date",
        **_REGION_MONTH_FIELDS,
        "orders_count": "bigint",
        **_MEASURE_FIELDS,
        "step": "bigint",
    },
    REGION_MONTH_KEY,
)


def _union_orders_and_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Union complete orders and valid lines into one stream. Lines have a null `row_seq`."""
    order_region_months = with_calendar(
        fill_unknown(drop_missing_required(orders))
    ).select(*ORDER_REGION_MONTHS.columns)
    return append_rows(
        order_region_months, valid_lines(lines).filter("order_id IS NOT NULL")
    )


def _build_first_record_aggs() -> list[Column]:
    return [
        F.min("row_seq").alias("row_seq"),
        *(min_by(name, "row_seq").alias(name) for name in _REGION_MONTH_FIELDS),
    ]


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy(*ORDER_KEY).agg(*_build_first_record_aggs())


class LineRevenue(StreamJob):
    """Enriches each valid order line with its region, month and revenue.

    Lines are written immediately, with a null region and month if their order has not arrived. When the order or
    a duplicate with a lower `row_seq` arrives, its lines are appended again with the `row_seq` they supersede.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = ORDER_BUCKETS):
        super().__init__(spark, root)
        self._bucket = self.order_bucket(buckets)
        self._orders = self.stored(
            ORDER_REGION_MONTHS, _deduplicate_orders, self._bucket
        )
        self._lines = self.stored(ENRICHED_LINES, part=self._bucket)

    def prepare(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        return _union_orders_and_lines(orders, lines)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = self._touched_orders(batch_df, batch_id)
        changed_orders = orders.filter("row_seq IS DISTINCT FROM known_row_seq")
        new_lines = salted_join(
            batch_df.filter("row_seq IS NULL").select(*LINE_FIELDS),
            orders,
            ORDER_KEY,
            "left",
        )
        self._lines.merge(
            with_line_revenue(
                append_rows(new_lines, self._recalled_lines(changed_orders, batch_id))
            ),
            batch_id,
        )
        self._orders.merge(changed_orders, batch_id)

    def _touched_orders(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the first record of each order the batch references, with its previous `row_seq` as `known_row_seq`."""
        existing_orders = self._orders.read(
            batch_id,
            make_key_filter(
                batch_df.select(*ORDER_KEY).distinct(), ORDER_KEY, self._bucket
            ),
        )
        candidates = append_rows(
            batch_df.filter("row_seq IS NOT NULL"),
            existing_orders.withColumn("known_row_seq", col("row_seq")),
        )
        previous_row_seq = F.min("known_row_seq").alias("known_row_seq")
        return checkpoint(
            candidates.groupBy(*ORDER_KEY).agg(
                *_build_first_record_aggs(), previous_row_seq
            )
        )

    def _recalled_lines(self, changed_orders: DataFrame, batch_id: int) -> DataFrame:
        """Re-enrich the changed orders' stored lines that were unmatched or joined to a superseded record."""
        existing_lines = self._lines.read(
            batch_id, make_partition_filter(changed_orders, self._bucket)
        )
        lines = existing_lines.select(
            *LINE_FIELDS, col("row_seq").alias("replaced_row_seq")
        )
        return salted_join(lines, changed_orders, ORDER_KEY).filter(
            "replaced_row_seq <=> known_row_seq"
        )

    def read(self) -> DataFrame:
        lines = self._lines.read()
        join_keys = [*ORDER_KEY, "row_seq"]
        superseded_keys = (
            lines.filter("replaced_row_seq IS NOT NULL")
            .select(*ORDER_KEY, "replaced_row_seq")
            .toDF(*join_keys)
        )
        current_lines = salted_join(
            lines.filter("row_seq IS NOT NULL"),
            stage(superseded_keys.distinct()),
            join_keys,
            "left_anti",
        )
        return PRICED_LINES.conform(current_lines)


def _aggregate_order_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ORDER_KEY).agg(
        *_build_first_record_aggs(), *sum_columns(*ORDER_MEASURES)
    )


class SalesMonthly(StreamJob):
    """Maintains the monthly sales mart by region for each snapshot.

    Each micro-batch retracts the previous totals of the affected orders from the mart and adds their
    updated totals. State holds only per-order totals, not individual lines.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = ORDER_BUCKETS):
        super().__init__(spark, root)
        self._bucket = self.order_bucket(buckets)
        self._orders = self.stored(ORDER_TOTALS, _aggregate_order_totals, self._bucket)
        self._months = self.stored(
            REGION_MONTHLY_TOTALS,
            partial(latest_per_key, REGION_MONTHLY_TOTALS, "step"),
        )

    def prepare(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        measures = isnull("row_seq"), col("quantity"), line_gross(), line_net()
        return ORDER_TOTALS.conform(
            _union_orders_and_lines(orders, lines).withColumns(
                dict(zip(ORDER_MEASURES, measures))
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = checkpoint(_aggregate_order_totals(batch_df))
        previous_totals = checkpoint(
            self._orders.read(
                batch_id, make_key_filter(batch_totals, ORDER_KEY, self._bucket)
            )
        )
        updated_totals = _aggregate_order_totals(
            append_rows(previous_totals, batch_totals)
        )

        retractions, additions = (
            roll_up_order_totals(orders.filter("row_seq IS NOT NULL"))
            for orders in (previous_totals, updated_totals)
        )
        negated_measures = {
            name: -col(name) for name in ("orders_count", *ORDER_MEASURES)
        }
        deltas = append_rows(
            additions, retractions.withColumns(negated_measures)
        ).withColumn("step", lit(batch_id))
        totals_with_deltas = append_rows(self._months.read(batch_id), deltas)
        monthly_totals = totals_with_deltas.groupBy(*REGION_MONTH_KEY).agg(
            *sum_columns(*negated_measures), F.max("step").alias("step")
        )
        self._months.merge(monthly_totals.filter(col("step") == batch_id), batch_id)
        self._orders.merge(batch_totals, batch_id)

    def read(self) -> DataFrame:
        return finalize_sales_mart(self._months.read())
