"""Shared fixtures. The Spark session uses a time zone with DST to expose time zone bugs."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tarn.session import build_session, temporary_settings
from tarn.sources.schemas import SCHEMAS
from tests.helpers import create_df
from tests.rough_tables import write_edge_case_tables

LARGE_SCALE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tarn tests", "local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_at_scale(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins to mimic large-scale plans."""
    with temporary_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def rough_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(data_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory. The schema is DDL or a table name; dict rows may omit columns."""

    def build(schema: str, *rows: tuple | dict) -> DataFrame:
        return create_df(spark, SCHEMAS.get(schema, schema), rows)

    return build
