"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamReader

# Spark writes this file to the output folder once every write task has committed.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        """Return the recursive size of a path in bytes, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def is_complete(self, folder: str) -> bool:
        return self.exists(f"{folder}/{SUCCESS_MARKER}")

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        # Fetch the listing as a single string to avoid several Py4J calls per entry.
        statuses = self._system.listStatus(self._path(folder))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def stamp(self, paths: Iterable[str]) -> str:
        """Return a digest of the files' paths, sizes and modification times."""
        statuses = {
            path: self._system.getFileStatus(self._path(path)) for path in sorted(paths)
        }
        listing = [
            (path, status.getLen(), status.getModificationTime())
            for path, status in statuses.items()
        ]
        return hashlib.sha256(repr(listing).encode()).hexdigest()

    def fingerprint(self, folder: str) -> str | None:
        """Return a fingerprint that changes when a committed folder is rewritten or loses files; None if uncommitted."""
        if not self.is_complete(folder):
            return None
        marker_status = self._system.getFileStatus(
            self._path(f"{folder}/{SUCCESS_MARKER}")
        )
        summary = self._system.getContentSummary(self._path(folder))
        return f"{marker_status.getModificationTime()}:{summary.getFileCount()}:{summary.getLength()}"

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def move(self, folder: str, target: str) -> None:
        """Move a folder to `target`, which must not already exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(folder), self._path(target)
        ):
            raise OSError(f"Cannot move {folder} to {target}")

    def make_session_folder(self, folder: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))

    def release_session_folder(self, folder: str) -> None:
        """Delete a folder immediately if `make_session_folder` created it in this application; otherwise do nothing."""
        if self._system.cancelDeleteOnExit(self._path(folder)):
            self._system.delete(self._path(folder), True)

    def write_text(self, path: str, text: str = "") -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file. Fails if it exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def create_file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int = 10_000
) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in bounded micro-batches, regardless of file age."""
    return spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
    )


def create_writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Create a writer that emits the success marker even if the cluster configuration disables it."""
    return df.write.option(SUCCESS_MARKER_OPTION, True)


def write_and_count(
    df: DataFrame, folder: str, format: str = "parquet", **options
) -> int:
    """Write the DataFrame and return the row count observed during the write."""
    observation = Observation()
    create_writer_with_success_marker(
        df.observe(observation, count("*").alias("rows"))
    ).save(folder, format, **options)
    return observation.get["rows"]
