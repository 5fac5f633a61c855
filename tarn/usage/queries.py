"""Usage report queries that read their input tables from a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tarn.health.reports import find_backlog_episodes
from tarn.operators.profile import profile_columns
from tarn.plans.workspace import new_scratch_path
from tarn.sources.tables import read_table
from tarn.sources.versions import publish
from tarn.usage import containers, load, summaries

MIDWEEK = datetime(2025, 3, 6)
END_OF_WEEK = datetime(2025, 3, 10)


def classify_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each container with its outcome, normalized queue name and memory utilization."""
    return containers.classify(_allocations(spark, data_dir))


def scan_large_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return large containers requested by users in the two guaranteed queues from 4 to 6 March."""
    return containers.filter_large_user_containers(
        _allocations(spark, data_dir),
        datetime(2025, 3, 4),
        datetime(2025, 3, 7),
        ["spring", "jupyter"],
    )


def oversized_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find containers of healthy applications with large memory requests and low utilization."""
    nodes_df = read_table(spark, data_dir, "datanodes")
    return containers.find_oversized_containers(_allocations(spark, data_dir), nodes_df)


def sample_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all containers for a deterministic 10% sample of applications."""
    sample_df = containers.sample_by_application(_allocations(spark, data_dir), 0.1)
    return sample_df.select("container_id", "app_id", "cluster_id", "requested_at")


def explode_container_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode container tags into one row per tag."""
    return containers.flatten_tags(_allocations(spark, data_dir))


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and range for each scalar column of the allocations table."""
    return profile_columns(_allocations(spark, data_dir))


def queue_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each queue's peak load and time above its guaranteed share."""
    nodes_df = read_table(spark, data_dir, "datanodes")
    return load.queue_shares(_allocations(spark, data_dir), nodes_df, END_OF_WEEK)


def application_master_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long application masters exceeded their queue's memory limit."""
    nodes_df = read_table(spark, data_dir, "datanodes")
    return load.master_shares(_allocations(spark, data_dir), nodes_df, END_OF_WEEK)


def user_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each user exceeded the queue's per-user memory limit."""
    nodes_df = read_table(spark, data_dir, "datanodes")
    return load.user_shares(_allocations(spark, data_dir), nodes_df, END_OF_WEEK)


def application_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each queue's peak concurrent applications with its application limit."""
    return load.concurrent_applications(_allocations(spark, data_dir), END_OF_WEEK)


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each queue's peak pending requests and total time with a backlog."""
    return load.waiting_requests(_allocations(spark, data_dir), END_OF_WEEK)


def node_overcommit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each node's peak load and how long its allocations exceeded its capacity."""
    nodes_df = read_table(spark, data_dir, "datanodes")
    return load.node_overcommit(_allocations(spark, data_dir), nodes_df, END_OF_WEEK)


def containers_during_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cluster's load at the time of each health poll."""
    captures_df = read_table(spark, data_dir, "report_captures")
    return load.load_at_polls(captures_df, _allocations(spark, data_dir))


def failed_container_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the containers that ran concurrently on the same node as each failed container."""
    return load.neighbours_of_failures(_allocations(spark, data_dir))


def trailing_hour_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cluster demand over the trailing one-hour window for each request."""
    return load.trailing_window_demand(_allocations(spark, data_dir))


def daily_distinct_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct applications, users and nodes per cluster and day in New York time."""
    return summaries.local_daily_usage(
        _allocations(spark, data_dir), "America/New_York"
    )


def approx_distinct_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall distinct applications, users and nodes from stored HLL sketches."""
    sketches_df = summaries.build_daily_sketches(_allocations(spark, data_dir))
    return summaries.estimate_distinct_counts(
        publish(sketches_df, new_scratch_path(spark, "usage_sketches"))
    )


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by cluster, queue and day, with all subtotals and the grand total."""
    return summaries.cube(_allocations(spark, data_dir))


def queue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily container counts by queue, publish wide and long formats, and return the wide."""
    output_dir = new_scratch_path(spark, "queue_counts")
    wide_df = publish(
        summaries.pivot_queues(_allocations(spark, data_dir)), f"{output_dir}/wide"
    )
    publish(summaries.unpivot_queues(wide_df), f"{output_dir}/long")
    return wide_df


def container_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak memory's spread, exact quantiles and correlation with requested memory by queue."""
    return summaries.memory_statistics(_allocations(spark, data_dir))


def rank_users_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each cluster's users by container count."""
    return summaries.rank_users(_allocations(spark, data_dir))


def compare_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cluster's active users before and after ``MIDWEEK``."""
    return summaries.compare_periods(_allocations(spark, data_dir), MIDWEEK)


def application_node_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each application's hosts and the exit codes of its failed containers."""
    nodes_df = read_table(spark, data_dir, "datanodes")
    return summaries.collect_hosts_and_failures(_allocations(spark, data_dir), nodes_df)


def user_limit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's peak cluster share per queue and time above the per-user limit."""
    nodes_df = read_table(spark, data_dir, "datanodes")
    return load.dominant_user_shares(
        _allocations(spark, data_dir), nodes_df, END_OF_WEEK
    )


def concurrent_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cluster's peak pending and running applications with its application limit."""
    return load.application_concurrency(_allocations(spark, data_dir), END_OF_WEEK)


def backlog_episode_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a cluster's applications and container run time during each replication backlog."""
    episodes_df = find_backlog_episodes(read_table(spark, data_dir, "report_captures"))
    return load.episode_workload(
        episodes_df, _allocations(spark, data_dir), END_OF_WEEK
    )


def _allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "container_allocations")
