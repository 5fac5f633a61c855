"""Run a user-defined mapper, combiner and reducer as a MapReduce job with a secondary sort."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby, starmap
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructType

from tarn.functions.columns import contains_type

BUFFER_ROWS = 2**15
_VALUE_COLUMN = "_value"

MapOutput = tuple[tuple, tuple, Any]


@dataclass(frozen=True)
class MapReduceJob:
    """A MapReduce job in plain Python. ``key``, ``order`` and ``returns`` are DDL schema strings.

    ``mapper`` receives a row's values and yields zero or more ``(key, order, value)`` records,
    where ``key`` and ``order`` are tuples and ``value`` is any picklable object. ``reducer``
    receives a key and an iterator over its ``(order, value)`` pairs, in ascending order with nulls
    first, and yields tuples.

    ``combiner`` merges two values with the same key and order. It may run zero or more times, so
    the reducer must produce the same result whether or not such values were combined.
    """

    mapper: Callable[..., Iterable[MapOutput]]
    reducer: Callable[[tuple, Iterator[tuple[tuple, Any]]], Iterable[tuple]]
    key: str
    returns: str
    order: str | None = None
    combiner: Callable[[Any, Any], Any] | None = None


def map_reduce(
    df: DataFrame, job: MapReduceJob, buffer_rows: int = BUFFER_ROWS
) -> DataFrame:
    """Run the job and return the key columns followed by the reducer's output columns.

    Key equality follows ``GROUP BY`` semantics: nulls form one group, and so do NaNs.

    Spark sorts the map output, spilling to disk if needed, and streams it through the reducer, so
    a task buffers at most ``buffer_rows`` records regardless of key skew. A single task still reads
    all of a key's combined records; ``functions.aggregate_mergeable`` avoids that when order does
    not matter.
    """
    key_schema = StructType.fromDDL(job.key)
    reducer_schema = StructType.fromDDL(job.returns)
    sort_schema = StructType(
        [*key_schema, *(StructType.fromDDL(job.order) if job.order else [])]
    )
    shuffle_schema = StructType([*sort_schema]).add(_VALUE_COLUMN, "binary")
    output_schema = StructType([*key_schema, *reducer_schema])
    num_key_cols = len(key_schema)
    has_float_key = contains_type(key_schema, FloatType | DoubleType)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(starmap(job.mapper, _batches_to_tuples(batches)))
        if job.combiner:
            records = _apply_combiner(records, job.combiner, buffer_rows)
        serialized = (
            (*key, *order, pickle.dumps(value)) for key, order, value in records
        )
        return _tuples_to_batches(serialized, shuffle_schema, buffer_rows)

    def get_key(record: tuple) -> tuple:
        return (
            _normalize_nan(record[:num_key_cols])
            if has_float_key
            else record[:num_key_cols]
        )

    def apply_reducer(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(records, get_key):
            values = (
                (record[num_key_cols:-1], pickle.loads(record[-1])) for record in group
            )
            yield from ((*key, *row) for row in job.reducer(key, values))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _tuples_to_batches(
            apply_reducer(_batches_to_tuples(batches)), output_schema, buffer_rows
        )

    return (
        df.mapInArrow(map_partition, shuffle_schema)
        .repartition(*key_schema.names)
        .sortWithinPartitions(*sort_schema.names)
        .mapInArrow(reduce_partition, output_schema)
    )


def _apply_combiner(
    records: Iterable[MapOutput], combiner: Callable, buffer_rows: int
) -> Iterator[MapOutput]:
    buffer: dict[tuple[tuple, tuple], Any] = {}
    for key, order, value in records:
        sort_key = key, order
        buffer[sort_key] = (
            combiner(buffer[sort_key], value) if sort_key in buffer else value
        )
        if len(buffer) >= buffer_rows:
            yield from ((*sort_key, value) for sort_key, value in buffer.items())
            buffer = {}
    yield from ((*sort_key, value) for sort_key, value in buffer.items())


def _normalize_nan(value: Any) -> Any:
    """Replace each NaN with ``math.nan``; NaNs in containers compare equal only by identity."""
    if isinstance(value, dict):
        return {name: _normalize_nan(item) for name, item in value.items()}
    if isinstance(value, list | tuple):
        return type(value)(map(_normalize_nan, value))
    return math.nan if isinstance(value, float) and math.isnan(value) else value


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _tuples_to_batches(
    rows: Iterable[tuple], schema: StructType, batch_size: int
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    for chunk in batched(rows, batch_size):
        columns = zip(zip(*chunk, strict=True), arrow_schema.types, strict=True)
        yield pa.record_batch(
            [pa.array(values, dtype) for values, dtype in columns], schema=arrow_schema
        )
