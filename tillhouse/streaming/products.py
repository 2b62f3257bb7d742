"""Per-product aggregates maintained from a stream of order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.months import month_number
from tillhouse.operators.changes import latest_per_key
from tillhouse.operators.cleaning import valid_lines
from tillhouse.operators.joins import append_rows
from tillhouse.operators.marts import (
    roll_up_product_months,
    product_month_totals,
    top_products,
)
from tillhouse.quality.profiles import count_line_violations_per_product
from tillhouse.schemas import (
    MONTH_COLUMNS,
    ORDER_KEY,
    PRODUCT_MART,
    PRODUCT_MONTH_KEY,
    SNAPSHOT_COLUMN,
    Snapshot,
    Table,
)
from tillhouse.sources.scratch import checkpoint, stage
from tillhouse.sources.versioned import PARTITION_COLUMN
from tillhouse.streaming.job import (
    ORDER_BUCKETS,
    StreamJob,
    make_partition_filter,
    make_key_filter,
)

_QUALITY_COUNT_COLUMNS = (
    "line_count",
    "bad_quantity_lines",
    "bad_price_lines",
    "bad_discount_lines",
    "no_order_lines",
    "bad_lines",
)
_SNAPSHOT_MONTH_KEY = [SNAPSHOT_COLUMN, *MONTH_COLUMNS]

PRODUCT_MONTHLY_TOTALS = Table(
    "product_months",
    {
        name: PRODUCT_MART.types[name]
        for name in (*PRODUCT_MONTH_KEY, "items_sold", "net_revenue")
    },
    PRODUCT_MONTH_KEY,
)
LINE_QUALITY = Table(
    "line_quality",
    {
        SNAPSHOT_COLUMN: "date",
        "product_id": "string",
        **dict.fromkeys(_QUALITY_COUNT_COLUMNS, "bigint"),
        "step": "bigint",
    },
    (SNAPSHOT_COLUMN, "product_id"),
)


class TopProducts(StreamJob):
    """Maintains the product mart for each snapshot by joining streaming lines to the static `clean_orders`.

    Totals are kept for all products, since any of them may enter the top ranks. Only the months affected
    by a micro-batch are read and re-ranked. Orders are bucketed once at initialization, so each
    micro-batch reads only the buckets that its lines reference.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        clean_orders: DataFrame,
        buckets: int = ORDER_BUCKETS,
    ):
        super().__init__(spark, root)
        self._bucket = self.order_bucket(buckets)
        self._orders = stage(
            clean_orders.select(
                *ORDER_KEY, "order_ts", self._bucket.alias(PARTITION_COLUMN)
            ),
            partition_by=PARTITION_COLUMN,
        )
        self._totals = self.stored(
            PRODUCT_MONTHLY_TOTALS, roll_up_product_months, month_number()
        )
        self._board = self.stored(PRODUCT_MART)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return valid_lines(lines).drop("line_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._board.has(batch_id):
            return
        orders = self._orders.transform(make_partition_filter(batch_df, self._bucket))
        batch_totals = checkpoint(product_month_totals(Snapshot(orders, batch_df)))
        self._totals.merge(batch_totals, batch_id)

        affected_months = batch_totals.select(*_SNAPSHOT_MONTH_KEY).distinct()
        ranked_products = top_products(
            self._totals.read(
                only=make_key_filter(
                    affected_months, _SNAPSHOT_MONTH_KEY, month_number()
                )
            )
        )
        self._board.replace(
            append_rows(
                self._board.read().join(
                    affected_months, _SNAPSHOT_MONTH_KEY, "left_anti"
                ),
                ranked_products,
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._board.read()


class LineQuality(StreamJob):
    """Maintains running counts of invalid order lines per snapshot and product.

    The state is only a few counters per product, so it is kept in Spark's state store, and each
    micro-batch receives just the updated rows.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._counts = self.stored(
            LINE_QUALITY, partial(latest_per_key, LINE_QUALITY, "step")
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return count_line_violations_per_product(lines)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._counts.has(batch_id):
            # Force evaluation on replay: the state store commits a micro-batch only after its rows are computed.
            batch_df.write.format("noop").mode("append").save()
        self._counts.merge(batch_df.withColumn("step", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        return self._counts.read().drop("step")
