"""Conversions to and from the nested container and node records exchanged with other systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    concat_ws,
    struct,
    transform,
    trim,
)

from tarn.functions.columns import ColumnOrName
from tarn.functions.text import empty_to_null

NODE_TAG = "node"


def nest_containers(containers: DataFrame) -> DataFrame:
    resources = struct("memory_mb", "vcores").alias("resources")
    return containers.select(
        "container_id", "requested_at", "diagnostics", "tags", resources
    )


def flatten_containers(nested_df: DataFrame) -> DataFrame:
    """Flatten container records. Tags are joined with '|', and null tags become '?'."""
    return nested_df.select(
        "container_id",
        "requested_at",
        "resources.*",
        array_size("tags").alias("tag_count"),
        array_join("tags", "|", "?").alias("tag_text"),
        "diagnostics",
    )


def nest_nodes(nodes: DataFrame) -> DataFrame:
    """Prepare nodes for XML export. Null labels are dropped because XML has no null element."""
    return nodes.withColumn("label", array_compact("labels")).drop("labels")


def flatten_nodes(nested_df: DataFrame) -> DataFrame:
    """Flatten node records. Padding (insignificant in XML) is trimmed, and blanks become null."""

    def trim_to_null(text: ColumnOrName) -> Column:
        return empty_to_null(trim(text))

    return nested_df.select(
        "node_id",
        trim_to_null("host").alias("host"),
        trim_to_null("rack").alias("rack"),
        trim_to_null("hardware.model").alias("model"),
        "hardware.disk_gb",
        empty_to_null(concat_ws("|", transform("label", trim_to_null))).alias(
            "label_text"
        ),
    )
