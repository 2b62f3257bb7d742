"""Generate synthetic orders and lines at any scale, for load testing and for sharing in place of real data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    format_string,
    get,
    lit,
    sequence,
)

from tillhouse import rules
from tillhouse.functions.draws import RandomDraws
from tillhouse.operators.snapshots import with_snapshot_date
from tillhouse.schemas import BRONZE_LINES, ORDER_KEY


@dataclass(frozen=True)
class ShopConfig:
    """Distribution parameters for synthetic sales. Mappings hold the sampling weight of each value."""

    seed: int = 42
    opens: datetime = datetime(2023, 1, 1)
    closes: datetime = datetime(2024, 12, 31)
    customers: int = 2500
    products: int = 500
    max_quantity: int = 5
    regions: Mapping[str, float] = field(
        default_factory=lambda: {
            "North": 0.40,
            "South": 0.25,
            "East": 0.20,
            "West": 0.15,
        }
    )
    payment_methods: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(rules.PAYMENT_METHODS, 1)
    )
    statuses: Mapping[str, float] = field(
        default_factory=lambda: {"Completed": 0.92, "Cancelled": 0.06, "Returned": 0.02}
    )
    price_ranges: Mapping[tuple[int, int], float] = field(
        default_factory=lambda: {(5, 60): 0.70, (60, 250): 0.25, (250, 900): 0.05}
    )


DEFAULT_SHOP_CONFIG = ShopConfig()


def sequential_order_ids(spark: SparkSession, num_orders: int, day: date) -> DataFrame:
    """Generate sequential order keys starting at 1, with the sequence number in `row_seq`."""
    sequence_df = spark.range(1, num_orders + 1).toDF("row_seq")
    return with_snapshot_date(
        sequence_df.withColumn("order_id", format_string("ORD-%08d", "row_seq")), day
    )


def generate_synthetic_orders(
    order_keys: DataFrame, config: ShopConfig = DEFAULT_SHOP_CONFIG
) -> DataFrame:
    """Generate a random timestamp, customer, region, payment method and status for each order key."""
    draws = RandomDraws(config.seed, ["order_id"])
    offset_seconds = draws.whole_number(
        "time", 0, int((config.closes - config.opens).total_seconds())
    )
    start_ts = lit(config.opens.isoformat()).cast("timestamp_ntz")
    return order_keys.withColumns(
        {
            "order_ts": start_ts + expr("INTERVAL 1 SECOND") * offset_seconds,
            "customer_id": format_string(
                "CUST-%05d", draws.whole_number("customer", 1, config.customers)
            ),
            "region": draws.one_of("region", config.regions),
            "payment_method": draws.one_of("payment", config.payment_methods),
            "order_status": draws.one_of("status", config.statuses),
            "currency": lit(rules.CURRENCY),
        }
    )


def generate_synthetic_lines(
    order_keys: DataFrame, config: ShopConfig = DEFAULT_SHOP_CONFIG
) -> DataFrame:
    """Generate a random number of valid lines for each order key. The keys must be distinct."""
    line_count = RandomDraws(config.seed, ["order_id"]).whole_number(
        "lines", rules.MIN_LINES_PER_ORDER, rules.MAX_LINES_PER_ORDER
    )
    draws = RandomDraws(config.seed, ["order_id", "line_id"])
    price_tier = draws.one_of(
        "price range", dict(enumerate(config.price_ranges.values()))
    )
    prices = array(
        *(
            draws.hundredths("price", Decimal(low), Decimal(high))
            for low, high in config.price_ranges
        )
    )
    lines = order_keys.select(
        *ORDER_KEY, explode(sequence(lit(1), line_count)).alias("line_id")
    ).withColumns(
        {
            "product_id": format_string(
                "P-%04d", draws.whole_number("product", 1, config.products)
            ),
            "quantity": draws.whole_number("quantity", 1, config.max_quantity),
            "unit_price": get(prices, price_tier),
            "discount_pct": draws.hundredths(
                "discount", rules.MIN_DISCOUNT, rules.MAX_DISCOUNT
            ),
        }
    )
    return BRONZE_LINES.conform(lines)
