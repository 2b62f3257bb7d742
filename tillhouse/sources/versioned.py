"""Versioned Parquet tables with append-only commits, so an interrupted write cannot corrupt them.

Plain Parquet does not support in-place merges. Each commit is instead a new directory that becomes
visible once Spark marks it complete. A commit holds either the full table or the delta for one step,
so a small change to a large table needs only a small write. Assumes a single writer.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.schemas import Table
from tillhouse.sources.files import (
    HadoopFileSystem,
    create_writer_with_success_marker,
    write_and_count,
)

Transform = Callable[[DataFrame], DataFrame]

PARTITION_COLUMN = "part"

_COMMIT_DIR_PATTERN = re.compile(r"steps-(\d+)-(\d+)-level-(\d+)-[0-9a-f]+")


class Commit(NamedTuple):
    """A commit directory covering steps `first` through `last`, compacted `level` times."""

    first: int
    last: int
    level: int
    folder: str


class VersionedTable:
    """A stored table built from numbered steps, such as micro-batches or snapshots.

    `merge_fn` combines rows from multiple steps, e.g. by taking the latest row or the sum per key.
    It must be associative: merging in stages must give the same result as merging all at once. Without
    it, rows are appended. Every `fan_in` commits at one level are compacted into one at the next, so
    read and write amplification grow only logarithmically with the number of steps.

    If given, `part` is an integer expression derived from the row key, used to partition merged changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: Table,
        merge_fn: Transform | None = None,
        fan_in: int = 8,
        part: Column | None = None,
    ):
        self.spark = spark
        self.table = table
        self.folder = f"{root}/{table.name}"
        self._fold = merge_fn or (lambda df: df)
        self._fan_in = fan_in
        self._part = part
        self._files = HadoopFileSystem(spark, root)

    def steps(self) -> list[int]:
        """Return the committed steps in ascending order."""
        return sorted({commit.last for commit in self._commits()})

    def latest(self) -> Commit | None:
        return next(reversed(self._live()), None)

    def live_folders(self) -> list[str]:
        return [commit.folder for commit in self._live()]

    def read(
        self, before: int | None = None, only: Transform | None = None
    ) -> DataFrame:
        """Read the latest version of the table, or the version preceding step `before`.

        `only` filters by key before commits are merged, to avoid shuffling unrelated rows. It may also
        filter on `PARTITION_COLUMN` for partition pruning.
        """
        active_commits = self._live(before)
        df = self._scan(active_commits)
        if only and active_commits:
            df = only(df)
        return self.table.conform(self._fold(df) if len(active_commits) > 1 else df)

    def replace(self, df: DataFrame, step: int | None = None) -> int:
        """Commit `df` as a full replacement of the table and return the row count."""
        if step is None:
            latest = self.latest()
            step = latest.last + 1 if latest else 0
        return write_and_count(self.table.conform(df), self._new_folder(0, step, 0))

    def merge(self, changes_df: DataFrame, step: int) -> None:
        """Commit one step's changes, already deduplicated or aggregated. A replayed step is ignored."""
        if not self.has(step):
            self._write(changes_df, self._new_folder(step, step, 0))
        self._compact()

    def has(self, step: int) -> bool:
        """Return whether `step` or a later step has been committed."""
        latest = self.latest()
        return latest is not None and latest.last >= step

    def expired_folders(self) -> list[str]:
        """Return completed commit directories that are not needed for new reads or to replay the last step.

        Deleting them is left to the owner's retention job, which can account for long-running readers.
        """
        latest = self.latest()
        retained_commits = (
            {*self._live(), *self._live(latest.last)} if latest else set()
        )
        return [
            commit.folder
            for commit in self._commits()
            if commit not in retained_commits
        ]

    def _started(self) -> list[Commit]:
        matches = filter(
            None, map(_COMMIT_DIR_PATTERN.fullmatch, self._files.names(self.folder))
        )
        return [
            Commit(*map(int, match.groups()), f"{self.folder}/{match[0]}")
            for match in matches
        ]

    def _commits(self) -> list[Commit]:
        return [
            commit
            for commit in self._started()
            if self._files.is_complete(commit.folder)
        ]

    def _live(self, before: int | None = None) -> list[Commit]:
        """Return the minimal set of commits that covers each step exactly once, oldest first."""
        active_commits = []
        for commit in sorted(
            self._started(), key=lambda commit: (-commit.last, commit.first)
        ):
            if (before is None or commit.last < before) and self._files.is_complete(
                commit.folder
            ):
                active_commits.append(commit)
                before = commit.first
        return active_commits[::-1]

    def _scan(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            return self.table.empty(self.spark)
        commit_dirs = [commit.folder for commit in commits]
        if self._part is None:
            return self.spark.read.schema(self.table.ddl).parquet(*commit_dirs)
        return reduce(
            DataFrame.union,
            map(
                self.spark.read.schema(
                    f"{self.table.ddl}, {PARTITION_COLUMN} int"
                ).parquet,
                commit_dirs,
            ),
        )

    def _write(self, df: DataFrame, commit_dir: str) -> None:
        df = self.table.conform(df)
        if self._part is None:
            create_writer_with_success_marker(df).parquet(commit_dir)
        else:
            create_writer_with_success_marker(
                df.withColumn(PARTITION_COLUMN, self._part).hint(
                    "rebalance", PARTITION_COLUMN
                )
            ).parquet(commit_dir, partitionBy=PARTITION_COLUMN)

    def _new_folder(self, first_step: int, last_step: int, level: int) -> str:
        return f"{self.folder}/steps-{first_step:010d}-{last_step:010d}-level-{level}-{uuid.uuid4().hex[:12]}"

    def _compact(self) -> None:
        while True:
            candidates = self._live()[-self._fan_in :]
            if (
                len(candidates) < self._fan_in
                or candidates[0].level != candidates[-1].level
            ):
                return
            commit_dir = self._new_folder(
                candidates[0].first, candidates[-1].last, candidates[0].level + 1
            )
            self._write(self._fold(self._scan(candidates)), commit_dir)
