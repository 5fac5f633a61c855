"""Table-level statistics for a database."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tarn.functions.numbers import sum_or_zero
from tarn.warehouse.catalog import identifier, list_table_files, list_tables

_TABLE_STATS_SCHEMA = "table_name string, row_count long, column_count int, file_count long, size_bytes long"


def collect_table_stats(spark: SparkSession, database: str) -> DataFrame:
    """Return the row, column and file counts and the size in bytes of each table in the database.

    All tables are counted in a single job that reads no column data or file contents.
    """
    table_names = list_tables(spark, database)
    if not table_names:
        return spark.createDataFrame([], _TABLE_STATS_SCHEMA)
    input_dfs = [
        df for name in table_names for df in _build_stats_inputs(spark, database, name)
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
    )
    return combined_df.groupBy("table_name").agg(
        count("is_row").alias("row_count"),
        F.max("column_count").alias("column_count"),
        count("length").alias("file_count"),
        sum_or_zero("length").alias("size_bytes"),
    )


def _build_stats_inputs(
    spark: SparkSession, database: str, name: str
) -> list[DataFrame]:
    table = identifier(database, name)
    table_name_col = lit(name).alias("table_name")
    df = spark.table(table)
    column_count = lit(len(df.columns)).alias("column_count")
    return [
        spark.range(1, numPartitions=1).select(table_name_col, column_count),
        df.select(table_name_col, lit(True).alias("is_row")),
        list_table_files(spark, table).select(table_name_col, "length"),
    ]
