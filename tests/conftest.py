from __future__ import annotations

import os
import uuid

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tillhouse.session import build_session, override_conf
from tillhouse.sources.lake import Lake
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins so that small inputs behave like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with override_conf(spark, overrides):
        yield


def table_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small() -> str:
    return table_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return table_folder("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return table_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def namespace() -> str:
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def warehouse(spark, tmp_path, namespace) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "lake" / "warehouse"), namespace).create()
