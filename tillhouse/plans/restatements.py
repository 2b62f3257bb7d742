"""Apply restatement batches to the sales fact table. Each batch is applied atomically."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.operators.constraints import validate_batches
from tillhouse.operators.facts import merge_batches
from tillhouse.operators.joins import salted_join
from tillhouse.plans.load import upsert_fact
from tillhouse.schemas import (
    DIM_REGION,
    DIM_TIME,
    FACT_BATCHES,
    FACT_SALES,
    SNAPSHOT_COLUMN,
    Table,
)
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import checkpoint, stage
from tillhouse.sources.warehouse import Warehouse

REJECTED_BATCHES = Table(
    "refused_fact_batches",
    {**FACT_BATCHES.types, "reasons": "string", SNAPSHOT_COLUMN: "date"},
    folder="quarantine/fact_sales_batches",
)


def apply_fact_batches(
    lake: Lake, warehouse: Warehouse, day: date, batches: DataFrame
) -> DataFrame:
    """Quarantine batches with constraint violations under `day` and merge the rest in ascending batch order.

    Validation results are independent, so all batches are validated together and the fact table is
    written once. Returns the merged rows, each with its `last_batch_id`.
    """
    validation_results = validate_batches(
        batches, warehouse.read(DIM_TIME), warehouse.read(DIM_REGION)
    )
    rejected = stage(
        validation_results.filter("NOT accepted").select("batch_id", "reasons")
    )
    lake.write(REJECTED_BATCHES, day, salted_join(batches, rejected, ["batch_id"]))
    merged = checkpoint(
        merge_batches(salted_join(batches, rejected, ["batch_id"], "left_anti"))
    )
    upsert_fact(warehouse, FACT_SALES, merged)
    return merged
