"""Test helpers for building small DataFrames and inspecting results, files and query plans."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START_TIME = datetime(2025, 3, 9, 2)


def at(seconds: float = 0, micros: int = 0) -> datetime:
    """Return a timestamp offset from the start of the DST gap in the test session's time zone."""
    return START_TIME + timedelta(seconds=seconds, microseconds=micros)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple | dict]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def rows_of(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (table.select(*columns) if columns else table).collect()
    return sort_rows(map(tuple, rows))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(directory: str) -> list[Path]:
    return sorted(Path(directory.removeprefix("file:")).rglob("part-*"))


def delete_last_commit(destination: str) -> None:
    """Simulate a stream crashing after writing its last batch but before committing it."""
    commits_dir = Path(destination, "_checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def rows_scanned(table: DataFrame) -> int:
    """Execute the query and return the number of rows its Parquet scans read after data skipping."""

    def count_scanned_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_scanned_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_scanned_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_scanned_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    table.collect()
    return count_scanned_rows(table._jdf.queryExecution().executedPlan())


def explain_plan(table: DataFrame) -> str:
    return table._sc._jvm.PythonSQLUtils.explainString(
        table._jdf.queryExecution(), "formatted"
    )
