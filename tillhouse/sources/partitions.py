"""Partition-level overwrites by date or month, in a layout that any Parquet reader can open.

Each partition is a directory, `<root>/<column>=<value>`, containing only the current files. New data is
staged under `_<table>`, a sibling of the root. Once the write completes, the old directory is archived under
`_<table>` and the staged directory is moved into place. A failed write therefore leaves the table unchanged,
readers never see a mix of old and new rows, and nothing is deleted. A crash between the two moves leaves
the partition missing until the job is rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.sources.files import SUCCESS_MARKER, HadoopFileSystem, write_and_count

PartitionValue = date | int | str

# Marker file for directories published by this library. Contains the label supplied by the writer.
_PUBLISHED = "_PUBLISHED"


class Partitions:
    """Manages the partitions under `root` for a low-cardinality column. Assumes a single writer."""

    def __init__(self, fs: HadoopFileSystem, root: str, column: str):
        self.root = root
        self._files = fs
        self._column = column
        parent_dir, _, table_name = root.rpartition("/")
        self._aside = f"{parent_dir}/_{table_name}"

    def folder(self, value: PartitionValue) -> str:
        return f"{self.root}/{self._column}={value}"

    def current(self, value: PartitionValue) -> str | None:
        """Return the partition directory, or None if it has not been published."""
        return (
            self.folder(value)
            if self._files.exists(f"{self.folder(value)}/{_PUBLISHED}")
            else None
        )

    def all_current(self) -> dict[str, str]:
        """Return all published partition directories, keyed by partition value as a string."""
        prefix = f"{self._column}="
        values = (
            name.removeprefix(prefix)
            for name in self._files.names(self.root)
            if name.startswith(prefix)
        )
        return {value: path for value in values if (path := self.current(value))}

    def label(self, value: PartitionValue) -> str | None:
        return (
            self._files.read_text(f"{path}/{_PUBLISHED}")
            if (path := self.current(value))
            else None
        )

    def write(self, value: PartitionValue, df: DataFrame, **options) -> int:
        """Overwrite one partition and return the row count. `options` are passed to the writer."""
        self._refuse_foreign([value])
        staging_dir = self.new_draft()
        row_count = write_and_count(df, staging_dir, **options)
        self._publish(value, staging_dir)
        return row_count

    def replace(
        self,
        values: Collection[PartitionValue],
        df: DataFrame,
        label: str = "",
        keep_column: bool = False,
        **options,
    ) -> int:
        """Overwrite the given partitions in one pass, even those with no rows in `df`. Return the number of rows written."""
        self._refuse_foreign(values)
        staging_dir = self.new_draft()
        partition_column = f"{self._column}_part" if keep_column else self._column
        filtered_df = df.filter(col(self._column).isin(list(values))).withColumn(
            partition_column, col(self._column)
        )
        row_count = write_and_count(
            filtered_df, staging_dir, partitionBy=partition_column, **options
        )
        for value in values:
            partition_dir = f"{staging_dir}/{partition_column}={value}"
            if self._files.exists(partition_dir):
                self._files.write_text(f"{partition_dir}/{SUCCESS_MARKER}")
            else:
                # Write an empty file so readers can still infer the schema.
                write_and_count(
                    filtered_df.drop(partition_column).limit(0),
                    partition_dir,
                    **options,
                )
            self._publish(value, partition_dir, label)
        return row_count

    def expired_folders(self) -> list[str]:
        """Return the archived partition directories. Deleting them is left to a retention job."""
        return [
            f"{self._aside}/replaced/{name}"
            for name in self._files.names(f"{self._aside}/replaced")
        ]

    def new_draft(self) -> str:
        """Return a unique staging path that is not visible to the table's readers."""
        return f"{self._aside}/drafts/{uuid.uuid4().hex}"

    def _refuse_foreign(self, values: Collection[PartitionValue]) -> None:
        for value in values:
            if not self.current(value) and self._files.names(self.folder(value)):
                raise FileExistsError(
                    f"{self.folder(value)} holds files that no job has published"
                )

    def _publish(
        self, value: PartitionValue, staging_dir: str, label: str = ""
    ) -> None:
        self._files.write_text(f"{staging_dir}/{_PUBLISHED}", label)
        if self._files.exists(self.folder(value)):
            self._files.move(
                self.folder(value),
                f"{self._aside}/replaced/{value}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}",
            )
        self._files.move(staging_dir, self.folder(value))
