"""Model persistence. Fitted models have few parameters, so they are saved as JSON and applied as column expressions."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import SparkSession

from tillhouse.sources.files import HadoopFileSystem


def round_for_determinism(value: float) -> float:
    """Round to 8 decimal places to remove floating-point noise caused by partition aggregation order."""
    return round(float(value), 8)


@dataclass(frozen=True)
class PersistableModel:
    """Base class for models whose state is fully described by their dataclass fields."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        HadoopFileSystem(spark, path).write_text(
            path, json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**json.loads(HadoopFileSystem(spark, path).read_text(path)))
