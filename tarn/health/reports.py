"""Replication and readiness history, parsed from the HDFS reports captured by watchers.

Each capture contains the raw output of a cluster-wide admin report, an fsck run for one path
and the safe mode probe. The text is parsed into a few metrics before any shuffle.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    format_string,
    lit,
    regexp_extract,
    struct,
    when,
)

from tarn.functions.columns import holds
from tarn.functions.text import extract_integer
from tarn.functions.times import elapsed_seconds, format_seconds
from tarn.operators.intervals import label_runs
from tarn.operators.joins import as_of_join
from tarn.operators.latest import last_per_key
from tarn.sources.versions import publish

POLL_KEY = ["cluster_id", "polled_at"]

# Labels in the output of `hdfs dfsadmin` and `hdfs fsck`.
ADMIN_BACKLOG_LABEL = "Under replicated"
LIVE_NODES_LABEL = "Live datanodes"
DEAD_NODES_LABEL = "Dead datanodes"
FSCK_BACKLOG_LABEL = "Under-replicated blocks"
SAFE_MODE_ON = "Safe mode is ON"
SAFE_MODE_OFF = "Safe mode is OFF"

# Status line format: the poll time followed by the four counts.
STATUS_FORMAT = (
    "[%s]  live=%s  dead=%s  under-replicated(admin)=%s  under-replicated(fsck)=%s"
)
MISSING_VALUE_TEXT = "n/a"

_FSCK_BACKLOG_PATTERN = (
    FSCK_BACKLOG_LABEL + r":[ \t]*([0-9]+) \(([0-9]+(?:\.[0-9]+)?) %\)"
)


def parse_admin_backlog() -> Column:
    """Parse the cluster's under-replicated block count from the end of the first matching line."""
    return extract_integer(
        _extract_from_label("admin_text", f"(?i){ADMIN_BACKLOG_LABEL}"),
        r"\s([0-9]+)\s*\z",
    )


def parse_status(captures: DataFrame, path: str | None = None) -> DataFrame:
    """Parse each capture into metrics and a status line. Supports streaming DataFrames.

    Missing or malformed metrics are null. Reports omit the dead nodes section when there
    are none, so the dead count defaults to 0 if a live count is present.
    """
    if path is not None:
        captures = captures.where(col("path") == path)
    live_count, dead_count = (
        extract_integer(
            _extract_from_label("admin_text", label), label + r" \(([0-9]+)\)"
        )
        for label in (LIVE_NODES_LABEL, DEAD_NODES_LABEL)
    )
    fsck_line = _extract_from_label("fsck_text", FSCK_BACKLOG_LABEL)
    metrics = captures.select(
        "capture_id",
        *POLL_KEY,
        "path",
        live_count.alias("live"),
        dead_count.alias("dead"),
        parse_admin_backlog().alias("admin_under"),
        extract_integer(fsck_line, _FSCK_BACKLOG_PATTERN).alias("fsck_under"),
        regexp_extract(fsck_line, _FSCK_BACKLOG_PATTERN, 2)
        .try_cast("double")
        .alias("fsck_pct"),
    ).withColumn("dead", coalesce("dead", when(col("live").isNotNull(), lit(0))))
    formatted_counts = [
        coalesce(col(name).cast("string"), lit(MISSING_VALUE_TEXT))
        for name in ("live", "dead", "admin_under", "fsck_under")
    ]
    return metrics.withColumn(
        "status_line",
        format_string(STATUS_FORMAT, format_seconds("polled_at"), *formatted_counts),
    )


def write_status(
    captures: DataFrame, destination: str, path: str | None = None
) -> DataFrame:
    """Write the deduplicated status table, optionally filtered to one monitored path."""
    return publish(parse_status(captures, path).distinct(), destination)


def find_readiness_periods(captures: DataFrame) -> DataFrame:
    """Find runs of consecutive polls in which a cluster was out of safe mode with a live node."""
    is_ready = holds(
        col("safemode_text").contains(SAFE_MODE_OFF)
        & col("admin_text").rlike(LIVE_NODES_LABEL + r" \(0*[1-9][0-9]*\)")
    )
    polls = captures.groupBy(*POLL_KEY).agg(bool_or(is_ready).alias("ready"))
    return (
        label_runs(polls, ["cluster_id"], "polled_at", col("ready"), "ended_at")
        .groupBy("cluster_id", "ended_at")
        .agg(
            F.min("polled_at").alias("ready_from"),
            F.max("polled_at").alias("last_ready_at"),
            count("*").alias("polls"),
        )
        .select("cluster_id", "ready_from", "last_ready_at", "polls", "ended_at")
    )


def find_backlog_episodes(captures: DataFrame) -> DataFrame:
    """Find runs of polls with under-replicated blocks and the recovery rate from each peak.

    Polls with a null backlog neither extend nor end an episode.
    """
    polls = (
        captures.groupBy(*POLL_KEY)
        .agg(F.max(parse_admin_backlog()).alias("backlog"))
        .where(col("backlog").isNotNull())
    )
    earliest_peak = F.min(struct((-col("backlog")).alias("depth"), "polled_at"))
    episodes = (
        label_runs(polls, ["cluster_id"], "polled_at", col("backlog") > 0, "ended_at")
        .groupBy("cluster_id", "ended_at")
        .agg(
            F.min("polled_at").alias("started_at"),
            count("*").alias("polls"),
            F.max("backlog").alias("peak_blocks"),
            earliest_peak["polled_at"].alias("peak_at"),
        )
    )
    recovery_seconds = elapsed_seconds("peak_at", "ended_at").cast("double")
    return episodes.select(
        "cluster_id",
        "started_at",
        "polls",
        "peak_blocks",
        "peak_at",
        "ended_at",
        (col("peak_blocks") / recovery_seconds).alias("blocks_per_second"),
    )


def get_health_at_start(
    containers: DataFrame, captures: DataFrame, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """As-of join each started container to its cluster's latest capture within ``max_age``."""
    safemode_text = col("safemode_text")
    safe_mode = when(safemode_text.contains(SAFE_MODE_ON), True).when(
        safemode_text.contains(SAFE_MODE_OFF), False
    )
    polls = last_per_key(
        captures.select(*POLL_KEY, "capture_id", safe_mode.alias("safe_mode")),
        POLL_KEY,
        ["capture_id"],
    )
    started_containers = containers.select(
        "container_id", "cluster_id", "started_at"
    ).dropna()
    joined = as_of_join(
        started_containers,
        polls,
        ["cluster_id"],
        "started_at",
        "polled_at",
        "container_id",
        max_age,
    )
    return joined.select(
        "container_id", "started_at", "capture_id", "polled_at", "safe_mode"
    )


def _extract_from_label(column: str, label: str) -> Column:
    """Extract the text from the first match of ``label`` to the end of that line."""
    return regexp_extract(column, label + r"[^\n]*", 0)
