import os
from pathlib import Path

import pytest

from crewledger.operators.skew import MIN_ROWS_SETTING
from crewledger.session import build_session
from crewledger.sources.warehouse import BUCKETS_SETTING, Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        BUCKETS_SETTING: "3",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Disable the C2 JIT compiler: its overhead outweighs the benefit for thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session with a low hot-key threshold, so that small tables exercise the skew-handling paths."""
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes source tables to a new directory; unspecified tables are written empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )
