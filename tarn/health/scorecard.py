"""Daily per-cluster scorecard combining storage, compute and log metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from tarn.functions.numbers import sum_or_zero
from tarn.functions.times import day_of
from tarn.health.reports import parse_admin_backlog
from tarn.logs.records import parse_error_headers
from tarn.operators.latest import first_per_key
from tarn.usage.containers import has_failed, request_day


def build_daily_scorecard(
    captures: DataFrame, containers: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Aggregate captures, peak backlog, containers, failures and log errors by cluster and day.

    Logs have no cluster ID, so an application's errors are attributed to the cluster of
    its first requested container.
    """
    storage_metrics = captures.groupBy(
        "cluster_id", day_of("polled_at").alias("day")
    ).agg(
        count_distinct("capture_id").alias("captures"),
        F.max(parse_admin_backlog()).alias("backlog"),
    )
    compute_metrics = containers.groupBy("cluster_id", request_day()).agg(
        count("*").alias("containers"),
        count_if(has_failed()).alias("failed_containers"),
    )
    app_clusters = first_per_key(
        containers.select("app_id", "cluster_id", "requested_at", "container_id"),
        ["app_id"],
        ["requested_at", "container_id"],
    )
    error_counts = (
        parse_error_headers(log_lines)
        .groupBy("app_id", day_of("logged_at").alias("day"))
        .agg(count_distinct("log_file", "line_no").alias("error_lines"))
        .join(app_clusters, "app_id")
        .select("cluster_id", "day", "error_lines")
    )
    count_columns = ("containers", "failed_containers", "error_lines")
    return (
        storage_metrics.unionByName(compute_metrics, allowMissingColumns=True)
        .unionByName(error_counts, allowMissingColumns=True)
        .groupBy("cluster_id", "day")
        .agg(
            sum_or_zero("captures").alias("captures"),
            F.max("backlog").alias("worst_backlog"),
            *[sum_or_zero(name).alias(name) for name in count_columns],
        )
    )
