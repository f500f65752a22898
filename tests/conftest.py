"""Shared fixtures for the Spark session and small test datasets."""

from collections.abc import Callable, Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from lapsewise.sources.scratch import scratch_space
from lapsewise.sources.tables import table_path
from tests import brute_force, odd_tables
from tests.support import CLUSTER_LIKE_CONF, get_data_dir


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session with task retries, in a time zone where DST skips midnight."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_space(session):
        yield session


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(set_conf: Callable[[str, object], None]) -> None:
    """Configure Spark to use cluster-scale query plans on small data."""
    for key, value in CLUSTER_LIKE_CONF.items():
        set_conf(key, value)


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with many ties, gaps and boundary values."""
    return odd_tables.write_parquet_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def unusable_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of tables with no valid sales or scores."""
    return odd_tables.write_parquet_tables(
        tmp_path_factory.mktemp("unusable"), odd_tables.make_invalid_tables()
    )


@pytest.fixture(scope="session")
def exported_sales() -> list[dict]:
    """Return the sales in the sample exports, parsed without Spark."""
    files = pq.read_table(
        table_path(get_data_dir("sf0.01"), "export_files")
    ).to_pylist()
    return [row for file in files for row in brute_force.load_export(file)[1]]
