"""Streaming jobs that maintain cleaned order tables from raw orders.

Deduplication depends only on row values, not on arrival order, so each micro-batch writes its own
deduplicated rows without reading the target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, unix_date

from tillhouse.operators.cleaning import (
    drop_missing_required,
    fill_unknown,
    deduplicate_orders,
)
from tillhouse.schemas import (
    BRONZE_ORDERS,
    ORDER_ATTRIBUTES,
    ORDER_KEY,
    SNAPSHOT_COLUMN,
    Table,
)
from tillhouse.streaming.job import StreamJob

DEDUPLICATED_ORDERS = Table("silver_orders", BRONZE_ORDERS.types, ORDER_KEY)
CURRENT_ORDERS = Table(
    "current_orders", {**BRONZE_ORDERS.types, "first_seen": "date"}, ("order_id",)
)


class SilverOrders(StreamJob):
    """Maintains the first complete record for each order in each snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._orders = self.stored(DEDUPLICATED_ORDERS, deduplicate_orders)

    def prepare(self, orders: DataFrame) -> DataFrame:
        return fill_unknown(drop_missing_required(orders))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._orders.merge(deduplicate_orders(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._orders.read().drop("row_seq")


def _get_latest_order_states(orders: DataFrame) -> DataFrame:
    precedence = struct(-unix_date(SNAPSHOT_COLUMN), "row_seq")
    latest_state = min_by(
        struct("row_seq", *ORDER_ATTRIBUTES, SNAPSHOT_COLUMN), precedence
    )
    latest_orders = orders.groupBy("order_id").agg(
        latest_state.alias("state"), F.min("first_seen").alias("first_seen")
    )
    return latest_orders.select("order_id", "state.*", "first_seen")


class CurrentOrders(StreamJob):
    """Maintains each order's state from its latest snapshot. Orders missing from later snapshots are retained."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._orders = self.stored(CURRENT_ORDERS, _get_latest_order_states)

    def prepare(self, orders: DataFrame) -> DataFrame:
        return fill_unknown(drop_missing_required(orders)).withColumn(
            "first_seen", col(SNAPSHOT_COLUMN)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._orders.merge(_get_latest_order_states(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._orders.read().drop("row_seq")
