"""Publish a completed run's tables and dashboard reports to the catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import kpis
from tillhouse.operators.facts import star_join
from tillhouse.operators.marts import product_month_totals
from tillhouse.plans.end_to_end import publish, get_warehouse
from tillhouse.plans.export import export_star_schema
from tillhouse.plans.silver import read_silver
from tillhouse.schemas import LAKE_TABLES, MONTH_COLUMNS
from tillhouse.sources.database import Database
from tillhouse.sources.lake import Lake, MissingSnapshotError
from tillhouse.sources.ledger import has_unfinished_run
from tillhouse.sources.namespace import DEFAULT_NAMESPACE


def publish_dashboard(
    spark: SparkSession,
    root: str,
    day: date,
    namespace: str = DEFAULT_NAMESPACE,
    database: Database | None = None,
) -> dict[str, DataFrame]:
    """Write the dashboard reports to the `day` partition of tables in `namespace` and return the stored results.

    Also registers the silver and gold tables in `namespace`, and exports the star schema if `database` is given.
    Top sellers are ranked from silver because the product fact table contains only the top products by revenue.
    """
    lake = Lake(spark, root, namespace)
    if has_unfinished_run(lake, day):
        raise MissingSnapshotError(f"The run of {day} under {root} has not finished")
    top_sellers = kpis.top_sellers(product_month_totals(read_silver(lake, day)))
    star = get_warehouse(lake, namespace).create().star()
    aov_rollup = kpis.aov_rollup(
        star_join(star.fact_sales, star.dim_time, star.dim_region)
    )
    reports = kpis.standard_reports(star) | {
        "aov_rollup": aov_rollup.sort("grain", "member"),
        "top_sellers": top_sellers.sort(
            "ranked_by", *MONTH_COLUMNS, "product_rank", "product_id"
        ),
    }
    published = publish(lake, day, reports)
    for table in LAKE_TABLES:
        lake.register(table)
    if database:
        export_star_schema(star, database)
    return published
