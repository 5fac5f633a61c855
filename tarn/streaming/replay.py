"""Replay a stored table through a streaming job, for backfills or testing."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, pmod
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.columns import ColumnOrName, holds
from tarn.functions.times import epoch_micros
from tarn.plans.workspace import new_scratch_path
from tarn.sources.storage import HadoopStorage
from tarn.streaming.clock import declare_complete
from tarn.streaming.runtime import count_dropped_late_rows

DELIVERIES = 3
_DELIVERY_COLUMN = "delivery"

StreamStarter = Callable[..., StreamingQuery]


def assign_deliveries_by_time(
    df: DataFrame, time_col: ColumnOrName, num_deliveries: int = DELIVERIES
) -> Column:
    """Assign delivery IDs by time quantile. Equal timestamps share a delivery; nulls go first."""
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    event_micros = epoch_micros(time_col)
    boundaries = (
        df.agg(percentile_approx(event_micros, quantiles, 100)).first()[0] or []
    )
    return sum(
        (holds(event_micros > boundary).cast("int") for boundary in boundaries), lit(0)
    )


def assign_deliveries_round_robin(
    sequence_col: str, num_deliveries: int = DELIVERIES
) -> Column:
    """Assign delivery IDs round-robin, for jobs that accept out-of-order rows."""
    return pmod(sequence_col, lit(num_deliveries))


def replay(
    df: DataFrame,
    delivery_id: Column,
    start_query: StreamStarter,
    complete_through: datetime | None = None,
) -> str:
    """Replay the rows one delivery at a time and return the job's destination path.

    ``start_query`` starts a streaming job. As in a scheduled run, the job is restarted for each
    delivery, processes it as one micro-batch and stops. The replay fails if the job drops a late
    row, since the output would be incomplete. If ``complete_through`` is given, the stream is
    declared complete through that time along with the last delivery.
    """
    return replay_sources([(df, delivery_id)], start_query, complete_through)


def replay_sources(
    sources: Sequence[tuple[DataFrame, Column]],
    start_query: StreamStarter,
    complete_through: datetime | None = None,
) -> str:
    """Like ``replay``, for a job with multiple sources, each paired with its delivery ID column."""
    spark = sources[0][0].sparkSession
    storage = HadoopStorage(spark)
    scratch_dir = new_scratch_path(spark, "replay")
    prefix = f"{_DELIVERY_COLUMN}="
    landing_dirs = []
    moves_by_delivery = defaultdict(list)
    for index, (df, delivery_col) in enumerate(sources):
        staging_dir = f"{scratch_dir}/waiting_{index}"
        landing_dirs.append(f"{scratch_dir}/landing_{index}")
        storage.make_folder(landing_dirs[-1])
        df.withColumn(_DELIVERY_COLUMN, delivery_col).write.parquet(
            staging_dir, partitionBy=_DELIVERY_COLUMN
        )
        partitions = [
            name for name in storage.names_in(staging_dir) if name.startswith(prefix)
        ]
        if not partitions:
            # Write one empty delivery so that the job still creates its table.
            partitions = [f"{prefix}0"]
            df.write.parquet(f"{staging_dir}/{partitions[0]}")
        for name in partitions:
            delivery_id = int(name.removeprefix(prefix))
            moves_by_delivery[delivery_id].append(
                (f"{staging_dir}/{name}", f"{landing_dirs[-1]}/{delivery_id}")
            )

    destination = f"{scratch_dir}/table"
    for delivery_id in sorted(moves_by_delivery):
        for move in moves_by_delivery[delivery_id]:
            storage.move(*move)
        if complete_through and delivery_id == max(moves_by_delivery):
            declare_complete(spark, destination, complete_through)
        query = start_query(spark, *landing_dirs, destination, None)
        query.awaitTermination()
        if count_dropped_late_rows(query):
            raise ValueError(
                f"Delivery {delivery_id} has rows that are later than the job allows"
            )
    return destination
