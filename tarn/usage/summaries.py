"""Container counts and memory usage, aggregated by cluster, queue, user and day."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    convert_timezone,
    count,
    count_distinct,
    count_if,
    covar_pop,
    covar_samp,
    date_sub,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    right,
    size,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from tarn.functions.columns import ColumnOrName
from tarn.functions.numbers import or_zero, sum_or_zero
from tarn.functions.times import format_seconds, timestamp_ntz_lit
from tarn.operators.joins import lookup_join
from tarn.operators.quantiles import build_distribution, quantile, rank_descending, tile
from tarn.usage.containers import has_failed, request_day, run_millis
from tarn.usage.limits import QUEUES

DISTINCT_COLUMNS = {"apps": "app_id", "users": "user_name", "nodes": "node_id"}
# 2**14 HyperLogLog registers give a standard error of 0.8 percent, in at most 8 KiB.
SKETCH_PRECISION = 14


def daily_summary(containers: DataFrame) -> DataFrame:
    """Aggregate container count, failures, run time and max memory per day, cluster and queue."""
    return containers.groupBy(request_day(), "cluster_id", "queue").agg(
        count("*").alias("containers"),
        count_if(has_failed()).alias("failed"),
        sum_or_zero(run_millis()).alias("run_ms"),
        F.max("memory_mb").alias("max_memory_mb"),
    )


def local_daily_usage(containers: DataFrame, time_zone: str) -> DataFrame:
    """Count distinct applications, users and nodes exactly, per cluster and day in ``time_zone``."""

    def to_local_time(timestamp: ColumnOrName) -> Column:
        return convert_timezone(lit("UTC"), lit(time_zone), timestamp)

    local_day = to_local_time("requested_at").cast("date").alias("local_day")
    return containers.groupBy("cluster_id", local_day).agg(
        date_sub("local_day", weekday("local_day")).alias("week_start"),
        (weekday("local_day") + 1).alias("weekday"),
        right(format_seconds(to_local_time(F.min("requested_at"))), lit(8)).alias(
            "first_local_time"
        ),
        count("*").alias("containers"),
        *[
            count_distinct(source_col).alias(name)
            for name, source_col in DISTINCT_COLUMNS.items()
        ],
    )


def build_daily_sketches(containers: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of each day's applications, users and nodes."""

    def build_sketch(source_col: str) -> Column:
        # Hash the values first, because HLL sketches ignore empty strings.
        hashed = when(col(source_col).isNotNull(), xxhash64(source_col))
        return hll_sketch_agg(hashed, SKETCH_PRECISION)

    return containers.groupBy(request_day()).agg(
        count("*").alias("containers"),
        *[
            build_sketch(source_col).alias(name)
            for name, source_col in DISTINCT_COLUMNS.items()
        ],
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per day and overall (period 'all') from the sketches alone."""
    daily_df = sketches.select(
        col("day").cast("string").alias("period"), "containers", *DISTINCT_COLUMNS
    )
    overall_df = sketches.agg(
        lit("all").alias("period"),
        sum_or_zero("containers").alias("containers"),
        *[hll_union_agg(name).alias(name) for name in DISTINCT_COLUMNS],
    )
    return daily_df.unionByName(overall_df).withColumns(
        {name: hll_sketch_estimate(name) for name in DISTINCT_COLUMNS}
    )


def cube(containers: DataFrame) -> DataFrame:
    """Compute totals for every grouping set of cluster, queue and day.

    Pre-aggregates at the finest grain to avoid expanding every input row into eight grouping sets.
    """
    dimensions = ["cluster_id", "queue", "day"]
    measures = ["containers", "failed", "memory_mb"]
    preaggregated_df = containers.groupBy("cluster_id", "queue", request_day()).agg(
        count("*").alias("containers"),
        count_if(has_failed()).alias("failed"),
        F.sum("memory_mb").alias("memory_mb"),
    )
    totals_df = preaggregated_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("grouping_level"),
        *[sum_or_zero(name).alias(name) for name in measures],
    )
    return totals_df.select("grouping_level", *dimensions, *measures)


def pivot_queues(containers: DataFrame) -> DataFrame:
    """Pivot daily container counts into one column per configured queue and one for all others."""
    pivot_columns = [f"n_{queue}" for queue in [*QUEUES, "other"]]
    queue_label = when(col("queue").isin(*QUEUES), col("queue")).otherwise("other")
    return (
        containers.withColumn("column", concat(lit("n_"), queue_label))
        .groupBy("cluster_id", request_day())
        .pivot("column", pivot_columns)
        .count()
        .fillna(0, pivot_columns)
    )


def unpivot_queues(wide_df: DataFrame) -> DataFrame:
    """Unpivot the output of ``pivot_queues`` to long format, keeping zero counts."""
    return wide_df.unpivot(["cluster_id", "day"], None, "queue_column", "containers")


def memory_statistics(containers: DataFrame) -> DataFrame:
    """Compute peak memory statistics per queue, including correlation with requested memory."""
    requested_col = "memory_mb"
    peak_col = "peak_memory_mb"
    measured_df = containers.select("queue", requested_col, peak_col).dropna(
        subset=[requested_col, peak_col]
    )
    both_have_variance = (F.min(requested_col) < F.max(requested_col)) & (
        F.min(peak_col) < F.max(peak_col)
    )
    correlation = try_divide(
        covar_pop(requested_col, peak_col),
        stddev_pop(requested_col) * stddev_pop(peak_col),
    )
    moments_df = measured_df.groupBy("queue").agg(
        count("*").alias("containers"),
        avg(peak_col).alias("mean_peak"),
        stddev_samp(peak_col).alias("stddev_peak"),
        covar_samp(requested_col, peak_col).alias("covariance"),
        when(both_have_variance, correlation).alias("correlation"),
    )
    quantiles_df = (
        build_distribution(measured_df, ["queue"], peak_col)
        .groupBy(col("queue").alias("same_queue"))
        .agg(
            quantile(peak_col, 0.5).alias("median_peak"),
            quantile(peak_col, 0.95).alias("p95_peak"),
        )
    )
    return moments_df.join(
        quantiles_df, col("queue").eqNullSafe(col("same_queue"))
    ).select(
        "queue",
        "containers",
        "mean_peak",
        "stddev_peak",
        "median_peak",
        "p95_peak",
        "covariance",
        "correlation",
    )


def rank_users(containers: DataFrame) -> DataFrame:
    """Rank users within each cluster by container count."""
    user_counts_df = (
        containers.where(col("user_name").isNotNull())
        .groupBy("cluster_id", "user_name")
        .agg(count("*").alias("containers"))
    )
    group_size = col("members")
    return rank_descending(
        user_counts_df, ["cluster_id"], "containers", "user_name"
    ).select(
        *user_counts_df.columns,
        "position",
        col("rank").alias("usage_rank"),
        col("dense_rank").alias("dense_usage_rank"),
        tile(col("position"), group_size, 4).alias("quartile"),
        or_zero(try_divide(col("rank") - 1, group_size - 1)).alias("rank_fraction"),
        (col("at_least") / group_size).alias("cumulative_share"),
    )


def compare_periods(containers: DataFrame, boundary: datetime) -> DataFrame:
    """Compare each cluster's users before and after ``boundary`` with six set and multiset operations.

    All six are derived from each user's row count in each period, so the table is scanned once.
    """
    is_before = col("requested_at") < timestamp_ntz_lit(boundary)
    before_count = col("before")
    after_count = col("after")
    operations = {
        "union_all": before_count + after_count,
        "intersect_all": least(before_count, after_count),
        "except_all": before_count - after_count,
        "union": lit(1),
        "intersect": (before_count > 0) & (after_count > 0),
        "except": after_count == 0,
    }
    return (
        containers.groupBy("cluster_id", "user_name")
        .agg(count_if(is_before).alias("before"), count_if(~is_before).alias("after"))
        .withColumns(
            {name: row_count.cast("long") for name, row_count in operations.items()}
        )
        .unpivot(["cluster_id", "user_name"], list(operations), "operation", "copies")
        .where(col("copies") > 0)
        .select("operation", "cluster_id", "user_name", "copies")
    )


def collect_hosts_and_failures(containers: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collect each application's hosts, sorted by name, and failure exit codes, sorted by end time.

    Rows are deduplicated and filtered first, so only distinct hosts and failures are collected.
    """
    app_nodes_df = containers.select("app_id", "node_id").distinct()
    hosts_df = (
        lookup_join(app_nodes_df, nodes.select("node_id", "host"), ["node_id"], "left")
        .groupBy("app_id")
        .agg(sort_array(collect_set("host")).alias("hosts"))
    )
    failure_struct = struct(
        col("ended_at").isNull(), "ended_at", "container_id", "exit_code"
    )
    failures_df = (
        containers.where(has_failed())
        .groupBy("app_id")
        .agg(sort_array(collect_list(failure_struct))["exit_code"].alias("codes"))
    )
    return hosts_df.join(failures_df, "app_id", "left").select(
        "app_id",
        size("hosts").cast("long").alias("host_count"),
        concat_ws(",", "hosts").alias("hosts"),
        concat_ws(",", col("codes").cast("array<string>")).alias("failure_codes"),
    )
