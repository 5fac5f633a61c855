"""Tests for cleanup of the scratch tables that iterative jobs write to the shared workspace."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col

from tarn.plans.workspace import ScratchTable
from tests.helpers import rows_of


def get_storage_dir(df: DataFrame) -> Path:
    return Path(unquote(urlparse(df.inputFiles()[0]).path)).parent


def test_scratch_table_retains_only_latest_write(spark):
    scratch_table, storage_dirs = ScratchTable(), []
    df = spark.range(3)
    for _ in range(3):
        df = scratch_table.write(df.select((col("id") + 1).alias("id")))
        storage_dirs.append(get_storage_dir(df))
    assert rows_of(df) == [(3,), (4,), (5,)]
    assert [storage_dir.exists() for storage_dir in storage_dirs] == [
        False,
        False,
        True,
    ]


def test_failed_scratch_table_write_preserves_previous_data(spark):
    scratch_table = ScratchTable()
    df = scratch_table.write(spark.range(2))
    with pytest.raises(PySparkException):
        scratch_table.write(df.where(assert_true(col("id") < 0).isNull()))
    assert rows_of(df) == [(0,), (1,)]
