"""Rule-based planning of file retention and compaction. No files are modified."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    rtrim,
    sort_array,
    struct,
    when,
)

from tarn.functions.numbers import BLOCK_BYTES, sum_or_zero
from tarn.functions.text import empty_to_null
from tarn.functions.times import elapsed_seconds, timestamp_ntz_lit
from tarn.operators.joins import MOST_CONDITION_ROWS, condition_join

RULES_SCHEMA = "rule_no int, folder string, days int, size_limit bigint, action string"
DEFAULT_RULES = (
    (1, "/tmp", 1, None, "delete"),
    (2, "/spark-logs", 5, None, "delete"),
    (3, "/datasets", 3, None, "archive"),
    (4, "/", 1, BLOCK_BYTES, "compact"),
)
NO_ACTION = "keep"

_SECONDS_PER_DAY = 86_400


def build_default_rules(spark: SparkSession) -> DataFrame:
    rows = array(*[struct(*map(lit, rule)) for rule in DEFAULT_RULES])
    return spark.range(0, 1, numPartitions=1).select(
        inline(rows.cast(f"array<struct<{RULES_SCHEMA}>>"))
    )


def plan_housekeeping(
    blocks: DataFrame,
    rules: DataFrame,
    now: datetime,
    max_rules: int = MOST_CONDITION_ROWS,
) -> DataFrame:
    """Return each file with its matching rule numbers and the lowest-numbered match's action.

    A rule matches files under its folder that were last modified at least ``days`` times
    24 hours before ``now`` and are smaller than its ``size_limit``, if set. Files with no
    modification time match no rules. Rule tables with more than ``max_rules`` rows are rejected.
    """
    files = blocks.groupBy("cluster_id", "path").agg(
        sum_or_zero("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("modified_at"),
    )
    prefix = concat(rtrim("folder", lit("/")), lit("/"))
    normalised_rules = rules.select(
        "rule_no",
        "action",
        "size_limit",
        when(prefix == "/", "").otherwise(prefix).alias("prefix"),
        (col("days").cast("long") * _SECONDS_PER_DAY).alias("least_age"),
    )
    join_condition = (
        col("path").startswith(col("prefix"))
        & (elapsed_seconds("modified_at", timestamp_ntz_lit(now)) >= col("least_age"))
        & (col("size_limit").isNull() | (col("size_bytes") < col("size_limit")))
    )
    rule_numbers = sort_array(collect_set("rule_no")).cast("array<string>")
    first_match = F.min(struct("rule_no", "action"))
    return (
        condition_join(files, normalised_rules, join_condition, "left", max_rules)
        .groupBy(*files.columns)
        .agg(
            empty_to_null(array_join(rule_numbers, ",")).alias("matched_rules"),
            first_match["rule_no"].alias("rule_no"),
            coalesce(first_match["action"], lit(NO_ACTION)).alias("action"),
        )
    )
