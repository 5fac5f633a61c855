"""Dependency analysis: stage DAGs within an application and table lineage across applications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    transform,
    try_subtract,
)

from tarn.history.events import POSITION_COLUMNS, read_events
from tarn.operators.graphs import compute_longest_paths, find_nearest_sources
from tarn.operators.latest import last_per_key

# Operators that precede a table name in a physical plan description.
READ_OPERATOR = "Scan parquet"
WRITE_OPERATOR = "InsertIntoHiveTable"


def compute_critical_paths(lines: DataFrame) -> DataFrame:
    """Compute the longest dependency path to each stage, by stage count and by duration.

    For a retried stage, only the last attempt is used.
    """
    completions = read_events(
        lines,
        ["StageCompleted"],
        "completed_stage_id",
        "parent_ids",
        "stage_submitted",
        "stage_completed",
    ).select(
        col("app_id").alias("graph"),
        col("completed_stage_id").alias("node"),
        greatest(try_subtract("stage_completed", "stage_submitted"), lit(0)).alias(
            "weight"
        ),
        transform("parent_ids", lambda parent_id: parent_id.try_cast("long")).alias(
            "parents"
        ),
        *POSITION_COLUMNS,
    )
    stages = last_per_key(
        completions.dropna(subset="node"), ["graph", "node"], POSITION_COLUMNS
    )
    return compute_longest_paths(stages).select(
        col("graph").alias("app_id"),
        col("node").alias("stage_id"),
        col("weight").alias("own_ms"),
        col("depth").cast("int"),
        col("length").alias("path_ms"),
    )


def extract_lineage_edges(lines: DataFrame) -> DataFrame:
    """Return distinct edges from each plan's input tables (``tail``) to its outputs (``head``)."""

    def extract_tables(operator: str) -> Column:
        return array_distinct(
            regexp_extract_all("plan", lit(rf"{operator} ([\w.]+)"), 1)
        )

    statements = read_events(lines, ["SQLExecutionStart"], "plan").select(
        extract_tables(READ_OPERATOR).alias("reads"),
        explode(extract_tables(WRITE_OPERATOR)).alias("head"),
    )
    edges = statements.select(explode("reads").alias("tail"), "head")
    return edges.where(col("tail") != col("head")).distinct()


def compute_lineage_depth(lines: DataFrame) -> DataFrame:
    """Find each table's nearest source table (one with no inputs) and its distance in hops."""
    return find_nearest_sources(extract_lineage_edges(lines)).select(
        col("node").alias("table_name"),
        col("hops").cast("int"),
        col("source").alias("nearest_source"),
        "inputs",
    )
