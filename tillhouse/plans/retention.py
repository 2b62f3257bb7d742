"""Find folders superseded by newer table versions. Deletion is left to the lake owner."""

from __future__ import annotations

from collections.abc import Iterator

from tillhouse.schemas import SNAPSHOT_COLUMN, Table
from tillhouse.sources.delivery import FEEDS
from tillhouse.sources.lake import Lake
from tillhouse.sources.partitions import Partitions
from tillhouse.sources.versioned import VersionedTable

_LAYERS = ("bronze", "silver", "gold", "quarantine", "reports", "warehouse", "history")


def expired_folders(lake: Lake) -> Iterator[str]:
    """Yield the lake's superseded table folders, which new reads no longer use."""
    for layer in (*_LAYERS, *(f"intake/{feed.name}" for feed in FEEDS)):
        root = f"{lake.root}/{layer}"
        for name in lake.files.names(root):
            yield from VersionedTable(
                lake.spark, root, Table(name, {})
            ).expired_folders()
            yield from Partitions(
                lake.files, f"{root}/{name}", SNAPSHOT_COLUMN
            ).expired_folders()
