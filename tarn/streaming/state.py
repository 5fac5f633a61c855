"""Apply a user-defined stateful function to each key's rows in event-time order, with a timeout.

State is kept in Spark's state store and survives restarts. Keys with no state and no buffered
events are removed. Results are independent of micro-batch boundaries: a timestamp is processed
only after the watermark has passed it, and a timeout fires only after its deadline has passed.

Spark's watermarks and timers have millisecond precision. For microsecond precision, they run on a
scaled *clock* where one millisecond represents half a microsecond. A row at ``t`` advances it to
``2t``, and declaring the stream complete through ``t`` advances it to ``2t + 1``.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any, Literal

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, timestamp_millis, unix_millis, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tarn.functions.numbers import sum_or_zero
from tarn.functions.times import EPOCH, epoch_micros, to_micros
from tarn.streaming.clock import ticks
from tarn.streaming.runtime import start_file_sink

ValueAggregations = Mapping[str, Literal["min", "max"]]

_AGG_FUNCTIONS = {"min": min, "max": max}
_LATE_ROWS_COLUMN = "_late_rows"
# The clock covers 1970 to 2116. Null or out-of-range timestamps map to a sentinel before its start.
_LAST_MICROS, _TOO_EARLY = 2**62 // 1_000 - 1, -1


@dataclass(frozen=True)
class StateFunction:
    """Callbacks, timeout and output schema for per-key stateful processing.

    ``step(state, time, *values)`` returns the next state and output rows with schema ``returns``.
    State consists of plain values, and is None initially and whenever there is nothing to store.
    If more than ``timeout`` elapses without a step, ``expire(state, time)`` returns the final
    rows and the state is removed.
    """

    step: Callable[..., tuple[Any, Iterable[tuple]]]
    expire: Callable[[Any, datetime], Iterable[tuple]]
    timeout: timedelta
    returns: str


def start_stateful_stream(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregations: ValueAggregations,
    function: StateFunction,
    destination: str,
    interval: timedelta | None = None,
    lateness: timedelta = timedelta(0),
) -> StreamingQuery:
    """Append the function's output rows with their keys, exactly once; see ``read_results``.

    Rows with the same key and timestamp form one step, using the min or max of each column in
    ``aggregations``, so duplicates have no effect. Rows with a null value are skipped. Rows more
    than ``lateness`` behind the latest event of an earlier batch are not applied, and are
    reported by ``count_late_rows``.
    """
    event_micros = epoch_micros(time_col)
    timestamped = events.dropna(subset=list(aggregations)).select(
        *keys,
        when(event_micros.between(1, _LAST_MICROS), event_micros)
        .otherwise(_TOO_EARLY)
        .alias("_at"),
        *aggregations,
    )
    output_schema = StructType(
        [*timestamped.select(*keys).schema, *StructType.fromDDL(function.returns)]
    )
    output_schema = output_schema.toNullable().add(_LATE_ROWS_COLUMN, "long")

    def update_state(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState):
        key_state = _KeyState(
            function, *(pickle.loads(state.get[0]) if state.exists else ())
        )
        watermark = state.getCurrentWatermarkMs()
        late_count = 0
        for pdf in pdfs:
            for micros, count, *values in pdf[
                ["_at", "_rows", *aggregations]
            ].itertuples(index=False):
                if 2 * micros < watermark:
                    late_count += count
                else:
                    key_state.receive(micros, values, aggregations)
        cutoff_micros = max(key_state.waiting, default=0) - to_micros(lateness)
        rows = [
            (*key, *row, None)
            for row in key_state.advance(max(watermark, 2 * cutoff_micros))
        ]
        if late_count:
            rows.append(
                (*key, *[None] * (len(output_schema) - len(key) - 1), late_count)
            )
        key_state.save(state)
        if rows:
            yield pd.DataFrame(rows, columns=output_schema.names, dtype=object)

    output_df = (
        _add_watermark_column(
            _aggregate_by_timestamp(timestamped, keys, aggregations),
            destination,
            lateness,
        )
        .groupBy(*keys)
        .applyInPandasWithState(
            update_state,
            output_schema,
            "series binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return start_file_sink(output_df, _table_path(destination), interval)


def read_results(spark: SparkSession, destination: str) -> DataFrame:
    return (
        spark.read.parquet(_table_path(destination))
        .where(col(_LATE_ROWS_COLUMN).isNull())
        .drop(_LATE_ROWS_COLUMN)
    )


def count_late_rows(spark: SparkSession, destination: str) -> int:
    return (
        spark.read.parquet(_table_path(destination))
        .agg(sum_or_zero(_LATE_ROWS_COLUMN))
        .first()[0]
    )


class _KeyState:
    """Per-key state: the user state, its timeout deadline and events awaiting the watermark."""

    def __init__(
        self,
        function: StateFunction,
        user_state: Any = None,
        deadline: int = 0,
        buffered_events=(),
    ):
        self._function = function
        self._held = user_state
        self._due = deadline
        self.waiting: dict[int, list] = dict(buffered_events)

    def receive(
        self, micros: int, values: list, aggregations: ValueAggregations
    ) -> None:
        agg_inputs = zip(
            aggregations.values(), values, self.waiting.get(micros, values)
        )
        self.waiting[micros] = [
            _AGG_FUNCTIONS[agg](new, old) for agg, new, old in agg_inputs
        ]

    def advance(self, watermark: int) -> Iterator[tuple]:
        for micros in sorted(
            micros for micros in self.waiting if 2 * micros < watermark
        ):
            yield from self._expire(2 * micros)
            self._held, rows = self._function.step(
                self._held, _time(micros), *self.waiting.pop(micros)
            )
            self._due = micros + to_micros(self._function.timeout)
            yield from rows
        yield from self._expire(watermark)

    def save(self, state: GroupState) -> None:
        timers = [2 * micros for micros in self.waiting] + [2 * self._due + 1] * (
            self._held is not None
        )
        if timers:
            state.update((pickle.dumps((self._held, self._due, self.waiting)),))
            state.setTimeoutTimestamp(min(timers))
        else:
            state.remove()

    def _expire(self, clock: int) -> Iterator[tuple]:
        if self._held is not None and 2 * self._due + 1 < clock:
            yield from self._function.expire(self._held, _time(self._due))
            self._held = None


def _aggregate_by_timestamp(
    df: DataFrame, keys: Sequence[str], aggregations: ValueAggregations
) -> DataFrame:
    """Pre-aggregate before the shuffle, using Arrow since Spark disallows streaming aggregation here."""
    schema = StructType([*df.schema]).add("_rows", "long")
    arrow_columns = [
        *keys,
        "_at",
        *(f"{name}_{agg}" for name, agg in aggregations.items()),
        "count_all",
    ]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by([*keys, "_at"], use_threads=False)
            aggregated = grouped.aggregate([*aggregations.items(), ([], "count_all")])
            yield from aggregated.select(arrow_columns).rename_columns(
                schema.names
            ).to_batches()

    return df.mapInArrow(aggregate_batches, schema)


def _add_watermark_column(
    df: DataFrame, destination: str, lateness: timedelta
) -> DataFrame:
    complete_through = least(epoch_micros("through"), lit(_LAST_MICROS))
    completion_markers = ticks(df.sparkSession, destination).select(
        (2 * complete_through + 1).alias("_clock")
    )
    watermarked = (
        df.withColumn("_clock", 2 * col("_at"))
        .unionByName(completion_markers, allowMissingColumns=True)
        .withColumn("_clock", timestamp_millis("_clock"))
        .withWatermark("_clock", f"{2 * to_micros(lateness)} milliseconds")
        .where(unix_millis("_clock") % 2 == 0)
    )
    # Scaled clock values overflow pandas timestamps, and late rows must be counted rather than
    # dropped, so set the column to null but keep its watermark metadata.
    null_timestamp = lit(None).cast("timestamp")
    watermark_metadata = watermarked.schema["_clock"].metadata
    return watermarked.select(
        *df.columns, null_timestamp.alias("_clock", metadata=watermark_metadata)
    )


def _table_path(destination: str) -> str:
    return f"{destination}/results"


def _time(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)
