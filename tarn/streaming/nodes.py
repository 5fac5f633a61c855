"""Node alerts derived from the heartbeat stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.columns import holds
from tarn.functions.times import floor_time
from tarn.health.heartbeats import NODE_TIMEOUT, is_over_limit
from tarn.operators.joins import lookup_join
from tarn.sources.versions import AppendTable
from tarn.streaming.runtime import read_parquet_stream, start_foreach_batch

_TRANSITION = "transition"
_LAST_BEAT = "last_beat"


def raise_disk_alerts(
    spark: SparkSession,
    source: str,
    destination: str,
    interval: timedelta | None = None,
    *,
    nodes: DataFrame,
) -> StreamingQuery:
    """Append an alert for each heartbeat over the disk usage limit; see ``read_disk_alerts``."""
    inventory = nodes.select("node_id", "host", "rack", "hardware.model")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = AppendTable(batch_df.sparkSession, destination)
        if not table.has_version(batch_id):
            table.append(
                lookup_join(batch_df, inventory, ["node_id"], "left"), version=batch_id
            )

    over_limit = read_parquet_stream(spark, source, "node_heartbeats").where(
        is_over_limit()
    )
    alerts = over_limit.select("node_id", "sent_at", "used_bytes")
    return start_foreach_batch(alerts, write_batch, destination, interval)


def read_disk_alerts(spark: SparkSession, destination: str) -> DataFrame:
    """Read the disk alerts with each node's host, rack and model (null for unknown nodes)."""
    return AppendTable(spark, destination).read()


def follow_liveness(
    spark: SparkSession,
    source: str,
    destination: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Append a transition when a node becomes live or times out; see ``read_node_transitions``.

    Batches must arrive in ``sent_at`` order. The state is the last heartbeat of each live node.
    It is committed in the same version as the transitions rather than kept in Spark's state
    store, whose timers cannot distinguish a 90-second gap from one a microsecond longer.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = AppendTable(batch_df.sparkSession, destination)
        if table.has_version(batch_id):
            return
        # A gap inside a timeout-sized bucket cannot time out, so one row per node and bucket is enough.
        spans = batch_df.groupBy("node_id", floor_time("sent_at", NODE_TIMEOUT)).agg(
            F.min("sent_at").alias("first"), F.max("sent_at").alias("last")
        )
        spans = spans.select("node_id", "first", "last")
        if batch_id:
            previous_state = table.read([batch_id - 1]).where(col("kind") == _LAST_BEAT)
            spans = spans.unionByName(
                previous_state.select("node_id", col("at").alias("last")),
                allowMissingColumns=True,
            )
        table.append(
            _compute_transitions(spans), version=batch_id, partition_by=["kind"]
        )

    heartbeats = read_parquet_stream(spark, source, "node_heartbeats")
    return start_foreach_batch(heartbeats, write_batch, destination, interval)


def read_node_transitions(spark: SparkSession, destination: str) -> DataFrame:
    """Read each node's transitions to 'live' or 'dead', with the time they took effect."""
    transitions = (
        AppendTable(spark, destination).read().where(col("kind") == _TRANSITION)
    )
    return transitions.select("node_id", col("at").alias("changed_at"), "new_state")


def _compute_transitions(spans: DataFrame) -> DataFrame:
    """Return the transitions implied by heartbeat spans, plus each live node's last heartbeat.

    A span carried over from the previous batch has a null ``first``. The current event time is
    the latest heartbeat across all nodes.
    """
    node_window = Window.partitionBy("node_id").orderBy(asc_nulls_first("first"))
    max_event_time = spans.agg(F.max("last")).scalar()
    timeout = lit(NODE_TIMEOUT)
    with_neighbors = spans.withColumns(
        {
            "before": lag("last").over(node_window),
            "after": lead("first").over(node_window),
            "clock": max_event_time,
        }
    )
    first, last = col("first"), col("last")
    becomes_live = ~holds(first - col("before") <= timeout)
    times_out = coalesce("after", "clock") - last > timeout
    row_specs = [
        (_TRANSITION, when(becomes_live, first), "live"),
        (_TRANSITION, when(times_out, last + timeout), "dead"),
        (_LAST_BEAT, when(~times_out & col("after").isNull(), last), "live"),
    ]
    candidates = [
        struct(
            lit(kind).alias("kind"),
            event_time.alias("at"),
            lit(state).alias("new_state"),
        )
        for kind, event_time, state in row_specs
    ]
    return with_neighbors.select("node_id", inline(array(*candidates))).dropna(
        subset="at"
    )
