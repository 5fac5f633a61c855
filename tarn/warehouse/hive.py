"""Features that require a Hive catalog: legacy storage formats and Hive UDFs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function

from tarn.functions.text import controls_to_spaces
from tarn.plans.sizing import get_shuffle_partitions
from tarn.plans.workspace import get_checkpoint_dir, make_unique_name
from tarn.sources.database import embedded_database_url
from tarn.sources.versions import SnapshotTable
from tarn.warehouse.catalog import identifier, quote_sql_string

STORAGE_FORMATS = ("textfile", "sequencefile", "rcfile", "avro")
MASK_UDF_CLASS = "org.apache.hadoop.hive.ql.udf.generic.GenericUDFMask"


def get_hive_session(spark: SparkSession) -> SparkSession:
    """Return ``spark`` if it has Hive support, otherwise a separate Hive-enabled session.

    Hive support cannot be enabled on an existing session. The separate session uses the same
    executors and stores data in the shared directory, but its metastore ends with this process.
    """
    if spark.conf.get("spark.sql.catalogImplementation") == "hive":
        return spark
    hive_session = _create_embedded_session(
        spark.sparkContext, get_checkpoint_dir(spark)
    )
    hive_session.conf.set("spark.sql.shuffle.partitions", get_shuffle_partitions(spark))
    return hive_session


def materialize_for_session(
    df: DataFrame, spark: SparkSession, destination: str
) -> DataFrame:
    """Materialize a Hive-dependent result and read it back in ``spark``, which may lack Hive."""
    version = SnapshotTable(df.sparkSession, destination).write(df)
    return SnapshotTable(spark, destination).read(version)


def save_as_format(df: DataFrame, table: str, storage_format: str) -> DataFrame:
    """Create or replace a table in one of ``STORAGE_FORMATS`` and read it back from the catalog.

    These formats use control characters as field and row delimiters, so control characters in
    string columns are replaced with spaces.
    """
    if storage_format not in STORAGE_FORMATS:
        raise ValueError(f"Unknown storage format {storage_format!r}")
    sanitized_columns = {
        name: controls_to_spaces(name) for name, dtype in df.dtypes if dtype == "string"
    }
    # The default null marker, \N, can occur in the data; a control character no longer can.
    options = {"fileFormat": storage_format, "serialization.null.format": "\x1f"}
    df.withColumns(sanitized_columns).write.saveAsTable(
        table, "hive", "overwrite", **options
    )
    return df.sparkSession.table(table)


@contextmanager
def compiled_function(
    spark: SparkSession, class_name: str
) -> Iterator[Callable[..., Column]]:
    """Register a Hive UDF class as a temporary function for the duration of a ``with`` block."""
    function_name = make_unique_name("compiled")
    spark.sql(
        f"CREATE TEMPORARY FUNCTION {identifier(function_name)} AS {quote_sql_string(class_name)}"
    )
    try:
        yield partial(call_function, function_name)
    finally:
        spark.sql(f"DROP TEMPORARY FUNCTION {identifier(function_name)}")


@cache
def _create_embedded_session(context: SparkContext, folder: str) -> SparkSession:
    session_conf = context._jvm.java.util.HashMap()
    session_conf.putAll(
        {
            "spark.checkpoint.dir": folder,
            "spark.sql.catalogImplementation": "hive",
            "spark.sql.warehouse.dir": f"{folder}/{make_unique_name('warehouse')}",
            "javax.jdo.option.ConnectionURL": embedded_database_url(context),
        }
    )
    session_class = context._jvm.org.apache.spark.sql.classic.SparkSession
    return SparkSession(context, session_class(context._jsc.sc(), session_conf))
