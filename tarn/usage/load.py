"""Concurrency and resource utilization metrics for clusters, queues, users and nodes."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tarn.functions.numbers import sum_or_zero, to_wide_decimal
from tarn.functions.times import HOUR, elapsed_seconds, epoch_micros, timestamp_ntz_lit
from tarn.operators.intervals import (
    compute_load_at,
    compute_load_over_time,
    compute_marked_overlaps,
    compute_trailing_totals,
)
from tarn.operators.joins import lookup_join, overlap_join
from tarn.plans.workspace import materialize
from tarn.usage.containers import has_failed, has_run
from tarn.usage.limits import MAX_APPLICATIONS, MIN_MEMORY_MB, QUEUES, USER_LIMIT_FACTOR

RUN_INTERVAL = ("started_at", "ended_at")


def cluster_capacity(nodes: DataFrame) -> DataFrame:
    """Return total memory and vcores per cluster, keeping clusters where both are positive."""
    return (
        nodes.groupBy("cluster_id")
        .agg(
            F.sum("memory_mb").alias("total_mb"), F.sum("vcores").alias("total_vcores")
        )
        .where((col("total_mb") > 0) & (col("total_vcores") > 0))
    )


def queue_shares(
    containers: DataFrame, nodes: DataFrame, horizon: datetime
) -> DataFrame:
    """Compute each queue's peak load and the time it spent above its guaranteed share.

    Uses the dominant resource share: the larger of the queue's fractions of cluster memory and
    vcores. Containers with no end time are assumed to run until ``horizon``.
    """
    load_df = compute_load_over_time(
        _fill_missing_end_time(containers.where(col("queue").isin(*QUEUES)), horizon),
        ["cluster_id", "queue"],
        *RUN_INTERVAL,
        _resource_columns(),
    )
    exceeds_guarantee = _exceeds_share(_queue_setting("guaranteed_pct"))
    return (
        lookup_join(load_df, cluster_capacity(nodes), ["cluster_id"])
        .groupBy("cluster_id", "queue")
        .agg(
            F.max("memory_mb").alias("peak_memory_mb"),
            F.max("vcores").alias("peak_vcores"),
            F.max(_dominant_share()).alias("peak_share"),
            _sum_seconds_where(exceeds_guarantee).alias("seconds_above"),
        )
    )


def master_shares(
    containers: DataFrame, nodes: DataFrame, horizon: datetime
) -> DataFrame:
    """Compare the memory allocated to application masters in each queue with the queue's limit.

    Above that limit, the scheduler stops launching new applications in the queue.
    """
    masters_df = containers.where(col("is_master") & col("queue").isin(*QUEUES))
    metrics = {"masters": lit(1), "memory_mb": col("memory_mb")}
    load_df = compute_load_over_time(
        _fill_missing_end_time(masters_df, horizon),
        ["cluster_id", "queue"],
        *RUN_INTERVAL,
        metrics,
    )
    limit_pct = _queue_setting("max_master_pct")
    return (
        lookup_join(load_df, cluster_capacity(nodes), ["cluster_id"])
        .groupBy("cluster_id", "queue")
        .agg(
            F.max("masters").alias("peak_masters"),
            F.max("memory_mb").alias("peak_memory_mb"),
            F.max(col("total_mb") * limit_pct / 100).alias("limit_mb"),
            _sum_seconds_where(
                _exceeds_percent("memory_mb", limit_pct, "total_mb")
            ).alias("seconds_above"),
        )
    )


def user_shares(
    containers: DataFrame, nodes: DataFrame, horizon: datetime
) -> DataFrame:
    """Compare allocated memory per queue and user with the scheduler's per-user limit.

    The limit is a multiple of the queue's guaranteed share, and at least the minimum container size.
    """
    group_keys = ["cluster_id", "queue", "user_name"]
    user_containers_df = containers.where(
        col("user_name").isNotNull() & col("queue").isin(*QUEUES)
    )
    load_df = compute_load_over_time(
        _fill_missing_end_time(user_containers_df, horizon),
        group_keys,
        *RUN_INTERVAL,
        {"memory_mb": col("memory_mb")},
    )
    user_share_mb = (
        col("total_mb") * _queue_setting("guaranteed_pct") * USER_LIMIT_FACTOR / 100
    )
    limit_mb = greatest(user_share_mb, lit(float(MIN_MEMORY_MB)))
    return (
        lookup_join(load_df, cluster_capacity(nodes), ["cluster_id"])
        .groupBy(*group_keys)
        .agg(
            F.max("memory_mb").alias("peak_memory_mb"),
            F.max(limit_mb).alias("limit_mb"),
            _sum_seconds_where(col("memory_mb") > limit_mb).alias("seconds_above"),
        )
    )


def dominant_user_shares(
    containers: DataFrame, nodes: DataFrame, horizon: datetime
) -> DataFrame:
    """Compute peak share, first limit breach and time above the limit per queue and user.

    As for queues, this uses the dominant resource share of cluster memory and vcores.
    """
    group_keys = ["cluster_id", "queue", "user_name"]
    user_containers_df = containers.where(
        col("user_name").isNotNull() & col("queue").isin(*QUEUES)
    )
    load_df = compute_load_over_time(
        _fill_missing_end_time(user_containers_df, horizon),
        group_keys,
        *RUN_INTERVAL,
        _resource_columns(),
    )
    limit_pct = _queue_setting("guaranteed_pct") * USER_LIMIT_FACTOR
    return (
        lookup_join(load_df, cluster_capacity(nodes), ["cluster_id"])
        .groupBy(*group_keys, (limit_pct / 100).alias("limit_share"))
        .agg(
            F.max(_dominant_share()).alias("peak_share"),
            _sum_seconds_where(_exceeds_share(limit_pct)).alias("seconds_above"),
            F.min(when(_exceeds_share(limit_pct), col("at"))).alias("first_above_at"),
        )
    )


def application_concurrency(
    containers: DataFrame, horizon: datetime, most: int = MAX_APPLICATIONS
) -> DataFrame:
    """Compute each cluster's peak application concurrency and time at or above the limit ``most``.

    An application is pending from its first request, and running from its first start until its
    last started container ends, including idle gaps. Missing end times default to ``horizon``.
    """
    last_end_time = F.max(when(col("started_at").isNotNull(), col("ended_at")))
    app_intervals_df = (
        _fill_missing_end_time(containers, horizon)
        .groupBy("cluster_id", "app_id")
        .agg(
            F.min("requested_at").alias("first"),
            F.min("started_at").alias("started"),
            coalesce(last_end_time, timestamp_ntz_lit(horizon)).alias("last"),
        )
        .where(col("first") < col("last"))
    )
    launch_time = greatest("first", least("started", "last"))
    # The "seen" phase is open-ended, so its load is the cumulative application count.
    phase_bounds = {
        "pending": (col("first"), launch_time),
        "running": (launch_time, col("last")),
        "seen": (col("first"), lit(None).cast("timestamp_ntz")),
    }
    phases = array(
        *[
            struct(lit(name).alias("phase"), start.alias("since"), end.alias("until"))
            for name, (start, end) in phase_bounds.items()
        ]
    )
    phase_intervals_df = app_intervals_df.select("cluster_id", inline(phases))
    metrics = {name: col("phase") == name for name in phase_bounds}
    active_count = col("pending") + col("running")
    return (
        compute_load_over_time(
            phase_intervals_df, ["cluster_id"], "since", "until", metrics
        )
        .groupBy("cluster_id")
        .agg(
            F.max("seen").alias("applications"),
            F.max(active_count).alias("peak_active"),
            F.max("pending").alias("peak_pending"),
            F.max("running").alias("peak_running"),
            F.min(struct((-active_count).alias("depth"), "at"))["at"].alias("peak_at"),
            (F.max(active_count) / most).alias("peak_ratio"),
            _sum_seconds_where(active_count >= most).alias("seconds_at_limit"),
        )
    )


def concurrent_applications(
    containers: DataFrame, horizon: datetime, most: int = MAX_APPLICATIONS
) -> DataFrame:
    """Compare each queue's concurrent applications with its share of the cluster limit ``most``.

    An application is active from its first request until its last container ends.
    """
    group_keys = ["cluster_id", "queue"]
    app_intervals_df = (
        _fill_missing_end_time(containers.where(col("queue").isin(*QUEUES)), horizon)
        .groupBy(*group_keys, "app_id")
        .agg(F.min("requested_at").alias("first"), F.max("ended_at").alias("last"))
    )
    queue_limit = floor(most * _queue_setting("guaranteed_pct") / 100)
    return (
        compute_load_over_time(
            app_intervals_df, group_keys, "first", "last", {"applications": lit(1)}
        )
        .groupBy(*group_keys)
        .agg(
            F.max("applications").alias("peak_applications"),
            F.max(queue_limit).alias("max_applications"),
            _sum_seconds_where(col("applications") > queue_limit).alias(
                "seconds_above"
            ),
        )
    )


def waiting_requests(containers: DataFrame, horizon: datetime) -> DataFrame:
    """Compute peak pending requests and memory, and time with a backlog, per cluster and queue.

    A request is pending until it is granted, or else until it is cancelled or ``horizon``.
    """
    requests_df = containers.withColumn(
        "left_at", coalesce("started_at", "ended_at", timestamp_ntz_lit(horizon))
    )
    metrics = {"requests": lit(1), "memory_mb": col("memory_mb")}
    return (
        compute_load_over_time(
            requests_df, ["cluster_id", "queue"], "requested_at", "left_at", metrics
        )
        .groupBy("cluster_id", "queue")
        .agg(
            F.max("requests").alias("peak_requests"),
            F.max("memory_mb").alias("peak_memory_mb"),
            _sum_seconds_where(col("requests") > 0).alias("seconds_waiting"),
        )
    )


def node_overcommit(
    containers: DataFrame, nodes: DataFrame, horizon: datetime
) -> DataFrame:
    """Compute peak load and time spent overcommitted for each node that ran containers."""
    assigned_df = _fill_missing_end_time(
        containers.where(col("node_id").isNotNull()), horizon
    )
    capacity_df = nodes.select(
        "node_id",
        col("memory_mb").alias("offered_mb"),
        col("vcores").alias("offered_vcores"),
    )
    is_overcommitted = (col("memory_mb") > col("offered_mb")) | (
        col("vcores") > col("offered_vcores")
    )
    return (
        lookup_join(
            compute_load_over_time(
                assigned_df, ["node_id"], *RUN_INTERVAL, _resource_columns()
            ),
            capacity_df,
            ["node_id"],
        )
        .groupBy(*capacity_df.columns)
        .agg(
            F.max("memory_mb").alias("peak_memory_mb"),
            F.max("vcores").alias("peak_vcores"),
            _sum_seconds_where(is_overcommitted).alias("seconds_over"),
        )
    )


def load_at_polls(captures: DataFrame, containers: DataFrame) -> DataFrame:
    """Compute a cluster's running containers and allocated memory and vcores at each health poll."""
    metrics = {"containers": lit(1), **_resource_columns()}
    return compute_load_at(
        captures, "polled_at", containers, ["cluster_id"], *RUN_INTERVAL, metrics
    )


def neighbours_of_failures(containers: DataFrame) -> DataFrame:
    """For each failed container, count the containers that ran concurrently on the same node."""
    assigned_df = containers.where(col("node_id").isNotNull() & has_run())
    overlaps_df = compute_marked_overlaps(
        assigned_df, ["node_id"], "container_id", *RUN_INTERVAL, has_failed()
    )
    return overlaps_df.withColumnsRenamed(
        {"overlapping": "neighbours", "overlapping_marked": "failed_neighbours"}
    )


def episode_workload(
    episodes: DataFrame, containers: DataFrame, horizon: datetime
) -> DataFrame:
    """Aggregate the containers and applications that ran during each cluster episode.

    Episodes and containers span ``started_at`` to ``ended_at``, or to ``horizon`` if that is null.
    Only the time that a container overlaps the episode is counted.
    """

    def interval_micros(*aliases: str) -> list[Column]:
        bounds = ["started_at", coalesce("ended_at", timestamp_ntz_lit(horizon))]
        return [
            epoch_micros(bound).alias(alias) for bound, alias in zip(bounds, aliases)
        ]

    episode_keys = ["cluster_id", "episode_start"]
    episode_bounds = [
        col("started_at").alias("episode_start"),
        col("ended_at").alias("episode_end"),
    ]
    episode_intervals_df = materialize(
        episodes.select(
            "cluster_id", *episode_bounds, *interval_micros("opens", "closes")
        )
    )
    run_intervals_df = containers.select(
        "cluster_id", "app_id", "exit_code", "memory_mb", *interval_micros("from", "to")
    )
    overlaps_df = overlap_join(
        run_intervals_df,
        episode_intervals_df,
        ["cluster_id"],
        ("from", "to"),
        ("opens", "closes"),
    )
    totals_df = overlaps_df.groupBy(*episode_keys).agg(
        count("*").alias("containers"),
        count_distinct("app_id").alias("apps"),
        count_if(has_failed()).alias("failed_containers"),
        (F.sum(to_wide_decimal("overlap")).cast("double") / 1e6).alias(
            "container_seconds"
        ),
        (
            F.sum(to_wide_decimal("overlap") * col("memory_mb")).cast("double") / 1e6
        ).alias("mb_seconds"),
    )
    workload_df = episode_intervals_df.select(*episode_keys, "episode_end").join(
        totals_df, episode_keys, "left"
    )
    return workload_df.fillna(0, totals_df.drop(*episode_keys).columns)


def trailing_window_demand(
    containers: DataFrame, window_duration: timedelta = HOUR
) -> DataFrame:
    """For each request, aggregate its cluster's requests over the trailing ``window_duration``."""
    requests_df = containers.select(
        "container_id", "cluster_id", "requested_at", "memory_mb"
    )
    return compute_trailing_totals(
        requests_df,
        ["cluster_id"],
        "requested_at",
        "container_id",
        "memory_mb",
        window_duration,
    ).select(
        "container_id",
        "requested_at",
        col("window_rows").alias("requests"),
        col("window_sum").alias("requested_mb"),
        col("window_max").alias("largest_mb"),
    )


def _resource_columns() -> dict[str, Column]:
    return {"memory_mb": col("memory_mb"), "vcores": col("vcores")}


def _fill_missing_end_time(containers: DataFrame, horizon: datetime) -> DataFrame:
    return containers.withColumn(
        "ended_at", coalesce("ended_at", timestamp_ntz_lit(horizon))
    )


def _queue_setting(setting: str) -> Column:
    return coalesce(
        *[
            when(col("queue") == name, getattr(config, setting))
            for name, config in QUEUES.items()
        ]
    )


def _dominant_share() -> Column:
    return greatest(
        col("memory_mb") / col("total_mb"), col("vcores") / col("total_vcores")
    )


def _exceeds_share(percent: Column) -> Column:
    return _exceeds_percent("memory_mb", percent, "total_mb") | _exceeds_percent(
        "vcores", percent, "total_vcores"
    )


def _exceeds_percent(allocated_col: str, percent: Column, capacity_col: str) -> Column:
    return (
        to_wide_decimal(allocated_col) * 100 > to_wide_decimal(capacity_col) * percent
    )


def _sum_seconds_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, elapsed_seconds("at", "until"))).cast("double")
