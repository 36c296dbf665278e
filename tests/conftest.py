"""Shared fixtures. The session time zone is neither UTC nor the service's, to expose time zone bugs."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from daysweep import Sandbox, build_session
from tests.helpers import make_plays_df

# Compilation dominates the runtime of tiny jobs. These settings do not affect plans or results.
TEST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "3g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Unlike the default timestamp encoding, this one supports predicate pushdown.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            **TEST_SPARK_CONF,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def explain(configure, capsys) -> Callable[[DataFrame], str]:
    """Return a function that captures a DataFrame's untruncated physical plan."""
    configure("spark.sql.maxMetadataStringLength", "10000")

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def run(spark) -> Iterator[Sandbox]:
    with Sandbox(spark) as sandbox:
        yield sandbox


@pytest.fixture(scope="session")
def test_data() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(
    params=[[], ["date_time"], ["id"]], ids=["unpartitioned", "by day", "by id"]
)
def layout(request) -> list[str]:
    """Return the partition columns for each table layout that a purge handles differently."""
    return request.param


@pytest.fixture
def stored_plays(run, layout) -> None:
    """Create the `plays` table with each partition layout."""
    run.store("plays", make_plays_df(run.spark), layout)
