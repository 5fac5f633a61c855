"""Node liveness and disk usage metrics derived from heartbeats."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    lit,
    max_by,
    regr_slope,
    signum,
    struct,
    try_divide,
    when,
)

from tarn.functions.numbers import or_zero, to_wide_decimal
from tarn.functions.times import elapsed_millis, epoch_micros
from tarn.operators.joins import lookup_join
from tarn.operators.latest import first_per_key, last_per_key
from tarn.operators.ordered import (
    following,
    first_in_series,
    previous_value,
    trailing_values,
    choose_scanner,
    total,
)
from tarn.plans.workspace import checkpoint

# The clusters mark a node dead after two 30 s recheck intervals plus ten missed 3 s
# heartbeats, and mark a disk unhealthy above 99 percent usage.
NODE_TIMEOUT = timedelta(seconds=90)
DISK_LIMIT_PCT = 99

HEARTBEAT_KEY = ["node_id", "sent_at"]


def deduplicate_heartbeats(heartbeats: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate heartbeats, keeping the given columns from the first record received."""
    return first_per_key(
        heartbeats.select(*HEARTBEAT_KEY, "received_at", *columns),
        HEARTBEAT_KEY,
        ["received_at"],
    )


def is_over_limit(limit_pct: int = DISK_LIMIT_PCT) -> Column:
    """Return whether disk usage strictly exceeds the limit, using exact decimal arithmetic."""
    return (col("capacity_bytes") > 0) & (
        to_wide_decimal("used_bytes") * 100
        > to_wide_decimal("capacity_bytes") * limit_pct
    )


def compute_node_liveness(
    heartbeats: DataFrame, nodes: DataFrame, timeout: timedelta = NODE_TIMEOUT
) -> DataFrame:
    """Classify listed or reporting nodes as live, dead or never seen as of the latest heartbeat."""
    as_of = heartbeats.agg(F.max("sent_at")).scalar()
    last_seen = heartbeats.groupBy("node_id").agg(F.max("sent_at").alias("last_seen"))
    status = (
        when(col("last_seen").isNull(), "never_seen")
        .when(col("as_of") - col("last_seen") > lit(timeout), "dead")
        .otherwise("live")
    )
    return (
        last_seen.withColumn("as_of", as_of)
        .join(nodes.select("node_id", lit(True).alias("listed")), "node_id", "full")
        .select(
            "node_id",
            "last_seen",
            elapsed_millis("last_seen", "as_of").alias("silent_ms"),
            status.alias("status"),
            col("listed").isNotNull().alias("known"),
        )
    )


def get_latest_disk_usage(
    heartbeats: DataFrame, limit_pct: int = DISK_LIMIT_PCT
) -> DataFrame:
    """Return each node's latest valid disk reading, flagged if it exceeds the limit."""
    usage_columns = ["node_id", "cluster_id", "sent_at", "used_bytes", "capacity_bytes"]
    valid_heartbeats = heartbeats.where(
        col("used_bytes").isNotNull() & (col("capacity_bytes") > 0)
    )
    negated_latency = (col("sent_at") - col("received_at")).alias("promptness")
    latest = last_per_key(
        valid_heartbeats.select(*usage_columns, negated_latency),
        ["node_id"],
        ["sent_at", "promptness"],
    )
    return latest.select(
        *usage_columns,
        (100.0 * col("used_bytes") / col("capacity_bytes")).alias("used_pct"),
        is_over_limit(limit_pct).alias("over_limit"),
    )


def compute_disk_balance(heartbeats: DataFrame, tolerance_pct: int = 10) -> DataFrame:
    """Compare each node's latest disk utilisation with its cluster's, as the HDFS balancer does.

    ``bytes_to_move`` is the amount needed to bring the node within the tolerance: positive
    to move data off the node, negative to move data onto it, and 0 if it is already balanced.
    """
    node_usage = checkpoint(get_latest_disk_usage(heartbeats))
    used_ratio = F.sum(to_wide_decimal("used_bytes")).cast("double") / F.sum(
        to_wide_decimal("capacity_bytes")
    ).cast("double")
    cluster_usage = node_usage.groupBy("cluster_id").agg(
        (100 * used_ratio).alias("cluster_pct")
    )
    deviation_pct = col("used_pct") - col("cluster_pct")
    excess_pct = signum(deviation_pct) * greatest(
        F.abs(deviation_pct) - tolerance_pct, lit(0.0)
    )
    return lookup_join(node_usage, cluster_usage, ["cluster_id"]).select(
        "node_id",
        "cluster_id",
        "used_pct",
        "cluster_pct",
        (excess_pct / 100 * col("capacity_bytes")).alias("bytes_to_move"),
    )


def forecast_disk_fill(
    heartbeats: DataFrame, limit_pct: int = DISK_LIMIT_PCT
) -> DataFrame:
    """Estimate the time until each node's disk reaches the limit, using linear regression.

    The forecast is null for disks that grow by less than one byte per second.
    """
    readings = deduplicate_heartbeats(
        heartbeats, "used_bytes", "capacity_bytes"
    ).dropna(subset="used_bytes")
    slope = regr_slope("used_bytes", epoch_micros("sent_at")) * 1e6
    trends = readings.groupBy("node_id").agg(
        count("*").alias("beats"),
        when(F.min("used_bytes") == F.max("used_bytes"), 0.0)
        .otherwise(slope)
        .alias("bytes_per_second"),
        max_by("used_bytes", "sent_at").alias("used"),
        max_by("capacity_bytes", "sent_at").alias("capacity"),
    )
    headroom = (
        to_wide_decimal("capacity") * limit_pct - to_wide_decimal("used") * 100
    ).cast("double") / 100
    seconds_to_limit = when(
        (col("bytes_per_second") >= 1) & (col("capacity") > 0),
        greatest(headroom / col("bytes_per_second"), lit(0.0)),
    )
    return trends.where(col("beats") >= 2).select(
        "node_id",
        "beats",
        "bytes_per_second",
        seconds_to_limit.alias("seconds_to_limit"),
    )


def compute_heartbeat_deltas(heartbeats: DataFrame, window_size: int = 10) -> DataFrame:
    """Compare each heartbeat with its node's previous, next and first heartbeats.

    Includes the running total of transfers and their moving average over ``window_size`` rows.
    """
    series = choose_scanner(heartbeats, ["node_id"])(
        deduplicate_heartbeats(heartbeats, "used_bytes", "transfers").drop(
            "received_at"
        ),
        ["node_id"],
        ["sent_at"],
        before=previous_value(struct("sent_at", "used_bytes")),
        next_sent_at=following("sent_at"),
        first_used=first_in_series("used_bytes"),
        running_transfers=total("transfers"),
        lately=trailing_values("transfers", window_size),
    )
    recent_transfers = [
        get("lately", index).cast("long") for index in range(window_size)
    ]
    moving_avg = try_divide(
        sum(map(or_zero, recent_transfers)),
        sum(v.isNotNull().cast("int") for v in recent_transfers),
    )
    return series.select(
        *HEARTBEAT_KEY,
        elapsed_millis("before.sent_at", "sent_at").alias("gap_ms"),
        "next_sent_at",
        (col("used_bytes") - col("before.used_bytes")).alias("used_delta"),
        (col("used_bytes") - col("first_used")).alias("used_since_first"),
        "running_transfers",
        moving_avg.alias("moving_transfers"),
    )
