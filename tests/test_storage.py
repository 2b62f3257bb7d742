from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tests.builders import DAY, make_df, line, collect_sorted_rows, snapshot
from tillhouse.concurrency import map_concurrently
from tillhouse.operators.marts import product_mart, sales_mart
from tillhouse.schemas import SILVER_LINES, Table
from tillhouse.session import fit_to_input, override_conf
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.lake import Lake, MissingSnapshotError
from tillhouse.sources.scratch import (
    scratch_folder,
    get_checkpoint_dir,
    stage,
    temporary_stage,
)
from tillhouse.sources.versioned import VersionedTable

EARLIER_DAY = date(2025, 1, 12)
COUNTS = Table("counts", {"name": "string", "amount": "bigint"}, ("name",))


def test_overwriting_date_partition_preserves_other_dates(spark, lake):
    df = make_df(spark, SILVER_LINES.types, [line("A"), line("A")])
    assert [lake.write(SILVER_LINES, day, df) for day in (EARLIER_DAY, DAY)] == [2, 2]
    assert lake.write(SILVER_LINES, DAY, df.filter("quantity > 5")) == 0
    assert lake.dates(SILVER_LINES) == [EARLIER_DAY, DAY]
    assert (
        collect_sorted_rows(lake.read_dates(SILVER_LINES, [EARLIER_DAY, DAY]))
        == [line("A", day=EARLIER_DAY)] * 2
    )


def test_uncommitted_snapshot_cannot_be_read(lake):
    Path(lake.snapshots(SILVER_LINES).folder(DAY)).mkdir(parents=True)
    assert lake.dates(SILVER_LINES) == []
    with pytest.raises(MissingSnapshotError):
        lake.read(SILVER_LINES, DAY)


def test_overwrite_is_atomic_and_retains_previous_version(spark, lake):
    lake.write(SILVER_LINES, DAY, make_df(spark, SILVER_LINES.types, [line("OLD")]))
    lake.write_dates(
        SILVER_LINES,
        [DAY],
        lake.read(SILVER_LINES, DAY).withColumn("order_id", lit("NEW")),
    )
    with pytest.raises(PySparkException):
        lake.write(
            SILVER_LINES,
            DAY,
            lake.read(SILVER_LINES, DAY).withColumn("quantity", raise_error("stopped")),
        )
    assert collect_sorted_rows(lake.read(SILVER_LINES, DAY)) == [line("NEW")]
    (expired_dir,) = lake.snapshots(SILVER_LINES).expired_folders()
    assert collect_sorted_rows(spark.read.parquet(expired_dir), "order_id") == [
        ("OLD",)
    ]


def test_external_readers_see_only_latest_published_version(spark, lake, namespace):
    catalog_lake = Lake(spark, lake.root, namespace)
    table_dir = f"{lake.root}/silver/order_items"
    catalog_lake.write(
        SILVER_LINES, EARLIER_DAY, make_df(spark, SILVER_LINES.types, [line("STAYS")])
    )
    for lines in ([line("A"), line("B")], [line("C")], []):
        catalog_lake.write_dates(
            SILVER_LINES, [DAY], make_df(spark, SILVER_LINES.types, lines)
        )
        assert collect_sorted_rows(
            spark.read.parquet(f"{table_dir}/ingestion_date={DAY}")
        ) == [row[:-1] for row in lines]
        assert pq.read_table(f"{table_dir}/ingestion_date={DAY}").num_rows == len(lines)
        for table_df in (
            spark.read.parquet(table_dir),
            spark.sql(f"SELECT * FROM {namespace}.silver_order_items"),
        ):
            assert collect_sorted_rows(table_df) == [
                *lines,
                line("STAYS", day=EARLIER_DAY),
            ]


class TestVersionedTable:
    @pytest.fixture
    def counts(self, spark, tmp_path):
        def sum_by_name(df):
            return df.groupBy("name").agg(F.sum("amount").alias("amount"))

        return VersionedTable(spark, str(tmp_path), COUNTS, sum_by_name, fan_in=2)

    def test_compaction_preserves_data_and_version_history(self, spark, counts):
        for step in range(5):
            counts.merge(make_df(spark, COUNTS.types, [("a", 10**step)]), step)
        assert [
            collect_sorted_rows(counts.read(before_step))
            for before_step in (0, 3, 4, None)
        ] == [
            [],
            [("a", 111)],
            [("a", 1111)],
            [("a", 11111)],
        ]
        active_dirs = {Path(path).parent.name for path in counts.read().inputFiles()}
        assert len(active_dirs) == 2
        assert counts.steps() == [0, 1, 2, 3, 4]
        assert len(counts.expired_folders()) == 6
        assert not active_dirs & {
            Path(expired_dir).name for expired_dir in counts.expired_folders()
        }

    def test_merge_is_idempotent_per_step(self, spark, counts):
        for _ in range(2):
            counts.merge(make_df(spark, COUNTS.types, [("a", 1)]), 0)
        assert collect_sorted_rows(counts.read()) == [("a", 1)]

    def test_failed_write_leaves_table_unchanged(self, spark, counts):
        counts.replace(make_df(spark, COUNTS.types, [("a", 1)]))
        with pytest.raises(PySparkException):
            counts.replace(counts.read().withColumn("amount", raise_error("stopped")))
        assert collect_sorted_rows(counts.read()) == [("a", 1)]
        counts.replace(counts.read().withColumn("amount", lit(2)))
        assert collect_sorted_rows(counts.read()) == [("a", 2)]


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    with override_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with override_conf(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert Path(scratch_folder(spark)).parent == tmp_path


def test_temporary_stage_deletes_only_its_own_files(spark, tmp_path):
    with temporary_stage(spark) as materialize:
        staged_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert staged_file.exists()
    assert not staged_file.exists()
    HadoopFileSystem(spark, str(tmp_path)).release_session_folder(str(tmp_path))
    assert tmp_path.exists()


def test_shuffle_partitions_scale_with_input_unless_configured(spark):
    session = spark.newSession()
    fit_to_input(session, 2**40)
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    session.conf.unset("spark.sql.shuffle.partitions")
    fit_to_input(session, 2**40)
    assert session.conf.get("spark.sql.shuffle.partitions") == "8192"


def test_fit_to_input_preserves_other_settings(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    fit_to_input(session, 0)
    assert session.conf.getAll == original_conf


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda size: 1 / size, [1, 0])
