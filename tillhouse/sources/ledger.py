"""Persistent record of a run's completed outputs, used to resume interrupted runs."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date
from itertools import takewhile

from tillhouse.schemas import SNAPSHOT_COLUMN
from tillhouse.sources.lake import Lake

_STARTED = "started"
_CLOSED = "closed"


@dataclass(frozen=True)
class TableOutput:
    """A completed output table, with the attempt that wrote it and the fingerprint of its files."""

    table_name: str
    attempt: int
    fingerprint: str


def _list_attempts(lake: Lake, day: date) -> tuple[str, list[str]]:
    root = f"{lake.root}/runs/{SNAPSHOT_COLUMN}={day.isoformat()}"
    return root, [f"{root}/{name}" for name in lake.files.names(root)]


def has_unfinished_run(lake: Lake, day: date) -> bool:
    """Return whether the latest run for the snapshot date started but never completed."""
    _, attempt_dirs = _list_attempts(lake, day)
    return bool(attempt_dirs) and not lake.files.exists(f"{attempt_dirs[-1]}/{_CLOSED}")


class RunLedger:
    """Tracks run progress for a snapshot date. Each instance starts a new attempt.

    A run stays open until an attempt closes it. A new run also starts if `fresh` is set, or if
    `run_signature`, which describes the run's input and options, differs from that of the open run.
    Each attempt has its own directory of small, immutable files.
    """

    def __init__(
        self, lake: Lake, day: date, fresh: bool = False, run_signature: str = ""
    ):
        self._files = lake.files
        root, previous_attempts = _list_attempts(lake, day)
        self._attempts = list(takewhile(self._is_open, reversed(previous_attempts)))[
            ::-1
        ]
        if self._attempts and (
            fresh or self._task_of(self._attempts[0]) != run_signature
        ):
            self.close()
            self._attempts.clear()
        attempt_id = (
            int(previous_attempts[-1].rpartition("-")[2]) + 1
            if previous_attempts
            else 1
        )
        self._attempts.append(f"{root}/attempt-{attempt_id:06d}")
        self._files.write_text(f"{self._attempts[-1]}/{_STARTED}", run_signature)

    @property
    def attempt(self) -> int:
        """The 1-based attempt number within the current run."""
        return len(self._attempts)

    def finished(self, table_name: str, output_dir: str | None) -> TableOutput | None:
        """Return the run's latest record for the table if its file fingerprint still matches, else None."""
        record_paths = (
            f"{attempt_dir}/{table_name}.json"
            for attempt_dir in reversed(self._attempts)
        )
        latest_path = next(filter(self._files.exists, record_paths), None)
        if latest_path is None or output_dir is None:
            return None
        try:
            output = TableOutput(**json.loads(self._files.read_text(latest_path)))
        except json.JSONDecodeError:
            return None
        return (
            output
            if output.fingerprint == self._files.fingerprint(output_dir)
            else None
        )

    def record(self, table_name: str, output_dir: str) -> TableOutput:
        fingerprint = self._files.fingerprint(output_dir)
        if fingerprint is None:
            raise FileNotFoundError(f"{table_name} is not finished at {output_dir}")
        output = TableOutput(table_name, self.attempt, fingerprint)
        self._files.write_text(
            f"{self._attempts[-1]}/{table_name}.json", json.dumps(asdict(output))
        )
        return output

    def close(self) -> None:
        self._files.write_text(f"{self._attempts[-1]}/{_CLOSED}")

    def _is_open(self, attempt_dir: str) -> bool:
        return not self._files.exists(f"{attempt_dir}/{_CLOSED}")

    def _task_of(self, attempt_dir: str) -> str | None:
        path = f"{attempt_dir}/{_STARTED}"
        return self._files.read_text(path) if self._files.exists(path) else None
