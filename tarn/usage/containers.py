"""Container-level column expressions, classification, filtering and sampling."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    lit,
    md5,
    posexplode_outer,
    struct,
    substring,
    trim,
    try_divide,
    when,
)

from tarn.functions.columns import holds
from tarn.functions.numbers import to_wide_decimal
from tarn.functions.text import ascii_lower, empty_to_null, extract_integer
from tarn.functions.times import day_of, elapsed_millis, in_time_range
from tarn.health.blocks import filter_live_nodes
from tarn.operators.joins import lookup_join
from tarn.usage.limits import DEFAULT_QUEUE, MAX_MEMORY_MB, MIN_MEMORY_MB

SERVICE_ACCOUNT_PREFIX = "svc_"


def has_failed() -> Column:
    """Return whether the exit code is nonzero. A missing exit code yields false, never null."""
    return holds(col("exit_code") != 0)


def has_run() -> Column:
    """Return whether the container started and ended with a positive duration."""
    return col("started_at") < col("ended_at")


def request_day() -> Column:
    return day_of("requested_at").alias("day")


def wait_millis() -> Column:
    return elapsed_millis("requested_at", "started_at")


def run_millis() -> Column:
    """Return the run time in milliseconds, or null unless ``has_run`` is true."""
    return when(has_run(), elapsed_millis("started_at", "ended_at"))


def normalize_queue() -> Column:
    return ascii_lower(trim("queue"))


def classify(containers: DataFrame) -> DataFrame:
    """Label each container with its outcome, normalize its fields and fill in defaults."""
    outcome = (
        when(col("started_at").isNull(), "pending")
        .when(col("ended_at").isNull(), "running")
        .when(col("exit_code").isNull(), "unknown")
        .when(col("exit_code") == 0, "succeeded")
        .otherwise("failed")
    )
    return containers.select(
        "container_id",
        outcome.alias("outcome"),
        coalesce(empty_to_null(normalize_queue()), lit(DEFAULT_QUEUE)).alias(
            "queue_name"
        ),
        coalesce("peak_memory_mb", "memory_mb", lit(MIN_MEMORY_MB)).alias(
            "effective_mb"
        ),
        extract_integer("app_id", r"_(\d{1,18})\z").alias("app_number"),
        try_divide("peak_memory_mb", "memory_mb").alias("memory_use"),
    )


def filter_large_user_containers(
    containers: DataFrame, start: datetime, end: datetime, queues: Sequence[str]
) -> DataFrame:
    """Return started containers of at least 1 GB from non-service accounts, with wait times."""
    return containers.where(
        in_time_range("requested_at", start, end)
        & col("queue").isin(*queues)
        & col("memory_mb").between(1024, MAX_MEMORY_MB)
        & ~col("user_name").startswith(SERVICE_ACCOUNT_PREFIX)
        & col("started_at").isNotNull()
    ).select(
        "container_id",
        "queue",
        "user_name",
        (col("memory_mb") / 1024).alias("memory_gb"),
        wait_millis().alias("wait_ms"),
    )


def find_oversized_containers(containers: DataFrame, nodes: DataFrame) -> DataFrame:
    """Find containers that could safely request less memory.

    These requested more than the mean for their cluster and queue, peaked below the fleet-wide
    mean peak, ran on a live node, and belong to an application with no failed containers.
    """
    output_columns = ["container_id", "app_id", "queue", "memory_mb", "peak_memory_mb"]

    def sum_and_count(col_name: str) -> Column:
        return struct(
            F.sum(to_wide_decimal(col_name)).alias("sum"),
            count(col_name).alias("count"),
        )

    queue_stats = containers.groupBy("cluster_id", "queue").agg(
        sum_and_count("memory_mb").alias("peers")
    )
    fleet_stats = containers.agg(sum_and_count("peak_memory_mb")).scalar()
    failed_apps = containers.where(has_failed()).select("app_id").distinct()

    candidates = containers.select(*output_columns, "cluster_id", "node_id").where(
        to_wide_decimal("peak_memory_mb") * fleet_stats["count"] < fleet_stats["sum"]
    )
    candidates = lookup_join(candidates, queue_stats, ["cluster_id", "queue"]).where(
        to_wide_decimal("memory_mb") * col("peers.count") > col("peers.sum")
    )
    candidates = lookup_join(
        candidates, filter_live_nodes(nodes).select("node_id"), ["node_id"], "semi"
    )
    return lookup_join(candidates, failed_apps, ["app_id"], "anti").select(
        *output_columns
    )


def sample_by_application(containers: DataFrame, fraction: float) -> DataFrame:
    """Return all containers for approximately ``fraction`` of the applications.

    Sampling is based on a hash of ``app_id``, so it is deterministic across runs and across
    tables with that key, and a smaller sample is always a subset of a larger one.
    """
    app_hash = conv(substring(md5("app_id"), 1, 8), 16, 10).cast("long")
    return containers.where(app_hash < math.ceil(fraction * 2**32))


def flatten_tags(containers: DataFrame) -> DataFrame:
    """Explode tags into one row each; an untagged container yields one row with a null tag."""
    tags = posexplode_outer("tags").alias("position", "tag")
    return containers.select("container_id", tags, "app_id")
