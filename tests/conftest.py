import os
from pathlib import Path

import pytest

from tests.builders import write_edge_case_tables, write_tables
from tests.support import LARGE_DATA_SETTINGS
from wakeline.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a non-UTC time zone, since results must not depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Disable the JVM's optimizing JIT compiler: its overhead outweighs the gain on short queries.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    )
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="module")
def few_state_stores(spark):
    """Reduce shuffle partitions: each commits a state store per micro-batch, which dominates small tests' runtime."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(params=["local", "known only to Spark"])
def any_store(request, spark, tmp_path_factory):
    """Return a function that formats a path as a local path or as a Hadoop ViewFS URI that PyArrow cannot resolve."""
    root = tmp_path_factory.getbasetemp()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./tests", root.as_uri()
    )
    return (
        str
        if request.param == "local"
        else lambda path: f"viewfs://mounted/tests/{path.relative_to(root)}"
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
