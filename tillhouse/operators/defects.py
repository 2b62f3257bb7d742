"""Inject known data quality defects into a snapshot to test cleaning and validation at full scale.

Injection is deterministic for a given input and seed, regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from tillhouse import rules
from tillhouse.functions.draws import RandomDraws
from tillhouse.operators.repeating import number_duplicates
from tillhouse.operators.sampling import in_exact_sample
from tillhouse.schemas import LINE_FIELDS

# Backup columns that preserve a line's source values when defects overwrite the original columns.
SOURCE_COLUMNS = {
    "order_id": "source_order_id",
    "quantity": "source_quantity",
    "discount_pct": "source_discount",
}


@dataclass(frozen=True)
class DefectRates:
    """Injection rates for each defect. Shares are exact fractions of the rows; chances are per-row probabilities."""

    seed: int = 42
    null_payment_share: Decimal = Decimal("0.02")
    null_region_share: Decimal = Decimal("0.005")
    duplicate_share: Decimal = Decimal("0.005")
    quantity_chances: Mapping[int, float] = field(
        default_factory=lambda: {20: 0.005, 0: 0.003, -1: 0.003}
    )
    discount_chance: float = 0.005
    discount_range: tuple[Decimal, Decimal] = (Decimal("0.51"), Decimal("0.80"))
    orphan_share: Decimal = Decimal("0.003")
    orphan_order_id: str = rules.PLACEHOLDER_ORDER_ID


DEFAULT_DEFECT_RATES = DefectRates()


def _with_duplicates(df: DataFrame, condition: Column, flag_column: str) -> DataFrame:
    """Duplicate the rows matching `condition` in a single pass, setting `flag_column` on the duplicates."""
    return df.withColumn(
        flag_column,
        explode(when(condition, lit([False, True])).otherwise(lit([False]))),
    )


class OrderDefectInjector:
    """Injects defects into raw `orders`, sampling rows by `row_seq` independently for each defect."""

    def __init__(self, orders: DataFrame, rates: DefectRates = DEFAULT_DEFECT_RATES):
        self.orders = orders
        self._defects = rates
        self._draws = RandomDraws(rates.seed, ["row_seq"])
        self._count = orders.count()

    def plant_nulls(self, orders: DataFrame) -> DataFrame:
        flags = {
            "payment_nulled": self._chosen("payment", self._defects.null_payment_share),
            "region_nulled": self._chosen("region", self._defects.null_region_share),
        }
        nulled_columns = {
            "payment_method": expr("if(payment_nulled, NULL, payment_method)"),
            "region": expr("if(region_nulled, NULL, region)"),
        }
        return orders.withColumns(flags).withColumns(nulled_columns)

    def plant_duplicates(self, orders: DataFrame) -> DataFrame:
        return _with_duplicates(
            orders, self._chosen("duplicate", self._defects.duplicate_share), "is_copy"
        )

    def plant_all(self) -> DataFrame:
        """Inject nulls before duplicates, so that each duplicate exactly matches its original in the output."""
        return self.plant_duplicates(self.plant_nulls(self.orders))

    def _chosen(self, defect_name: str, fraction: Decimal) -> Column:
        return in_exact_sample(
            self.orders,
            self._draws.ticket(defect_name),
            self._count,
            round(fraction * self._count),
        )


class LineDefectInjector:
    """Injects defects into raw `lines`. Lines have no key, so each is identified by its values and duplicate number."""

    def __init__(self, lines: DataFrame, rates: DefectRates = DEFAULT_DEFECT_RATES):
        backup_columns = {
            backup_name: col(name) for name, backup_name in SOURCE_COLUMNS.items()
        }
        self.lines = number_duplicates(lines, "copy_no").withColumns(backup_columns)
        self._defects = rates
        self._draws = RandomDraws(
            rates.seed,
            [*(SOURCE_COLUMNS.get(name, name) for name in lines.columns), "copy_no"],
        )

    def plant_bad_values(self, lines: DataFrame) -> DataFrame:
        quantity = self._draws.sometimes("quantity", self._defects.quantity_chances)
        discount = when(
            self._draws.uniform("discount") < self._defects.discount_chance,
            self._draws.hundredths("discount size", *self._defects.discount_range).cast(
                LINE_FIELDS["discount_pct"]
            ),
        )
        return lines.withColumns(
            {
                "quantity": coalesce(quantity, "quantity"),
                "discount_pct": coalesce(discount, "discount_pct"),
                "quantity_planted": quantity.isNotNull(),
                "discount_planted": discount.isNotNull(),
            }
        )

    def plant_orphans(self, lines: DataFrame) -> DataFrame:
        """Duplicate a fraction of the lines with the orphan order id (rounded down, at least one if the rate is non-zero)."""
        line_count = self.lines.count()
        orphan_count = (
            min(line_count, max(1, int(self._defects.orphan_share * line_count)))
            if self._defects.orphan_share
            else 0
        )
        is_sampled = in_exact_sample(
            self.lines, self._draws.ticket("orphan"), line_count, orphan_count
        )
        order_id = when(col("is_orphan"), self._defects.orphan_order_id).otherwise(
            col("order_id")
        )
        return _with_duplicates(lines, is_sampled, "is_orphan").withColumn(
            "order_id", order_id
        )

    def plant_all(self) -> DataFrame:
        return self.plant_orphans(self.plant_bad_values(self.lines))
