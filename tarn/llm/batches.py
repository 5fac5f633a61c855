"""Apply vectorized functions to a text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tarn.llm.arrays import changes
from tarn.plans.sizing import spread

BATCH_BYTES = 2**20
_ROW_BYTES = 64


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as nesting."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    return make_valid_utf8(coalesce(named(name).cast("string"), lit("")))


def columns_except(columns: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in columns if name.lower() not in excluded_lower]


class OutputLayout:
    """Output schema made of the passthrough input columns followed by the added columns.

    Passthrough columns get temporary numbered aliases so that their names cannot collide with
    internal columns.
    """

    def __init__(self, rows: DataFrame, keep: Sequence[str] | None, added: str):
        added_schema = StructType.fromDDL(added)
        self.kept = columns_except(
            rows.columns if keep is None else keep, added_schema.names
        )
        self.numbered = [f"_carried_{i}" for i in range(len(self.kept))]
        passthrough_types = [
            field.dataType for field in rows.select(*map(named, self.kept)).schema
        ]
        self.schema = StructType(
            [*map(StructField, self.numbered, passthrough_types), *added_schema]
        )
        self._added = to_arrow_schema(added_schema)

    def carried(self) -> list[Column]:
        return [
            named(name).alias(alias) for name, alias in zip(self.kept, self.numbered)
        ]

    def table(self, source: pa.Table, added: Sequence[Any]) -> pa.Table:
        added_arrays = [
            (
                values.cast(arrow_type)
                if isinstance(values, pa.Array)
                else pa.array(values, arrow_type)
            )
            for values, arrow_type in zip(added, self._added.types, strict=True)
        ]
        return pa.table(
            [*source.select(self.numbered).columns, *added_arrays], self.schema.names
        )

    def restore(self, result_df: DataFrame) -> DataFrame:
        return result_df.toDF(*self.kept, *self._added.names)


def map_column(
    rows: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence[Any]],
    added: str,
    keep: Sequence[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the ``added`` columns (DDL) by applying ``batch_fn`` to batches of texts or lists."""
    layout = OutputLayout(rows, keep, added)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_table_by_size(pa.table(batch), "_values", batch_bytes):
                yield from layout.table(
                    chunk, batch_fn(get_column_array(chunk, "_values"))
                ).to_batches()

    input_df = rows.select(*layout.carried(), input_col.alias("_values"))
    return layout.restore(input_df.mapInArrow(process_batches, layout.schema))


def map_texts(
    docs_df: DataFrame,
    text_col: str,
    batch_fn: Callable[[pa.Array], Sequence[Any]],
    added: str,
    keep: Sequence[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``map_column`` to a text column, using all cores even for a single small input file."""
    return map_column(
        spread(docs_df), text_or_empty(text_col), batch_fn, added, keep, batch_bytes
    )


def split_table_by_size(
    table: pa.Table, name: str, target_size: int
) -> Iterator[pa.Table]:
    """Yield slices of whole rows with about ``target_size`` bytes or elements in column ``name``."""
    column = table[name]
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    sizes = length_fn(column).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(changes((np.cumsum(sizes) - sizes) // target_size))
    for start, end in zip(starts, [*starts[1:], table.num_rows]):
        yield table.slice(start, end - start)


def get_column_array(table: pa.Table, name: str) -> pa.Array:
    column = table[name]
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def broadcast_per_worker[T](
    spark: SparkSession, data: Any, factory: Callable[[Any], T]
) -> Callable[[], T]:
    """Broadcast ``data`` and return a getter that caches ``factory(data)`` per Python worker.

    The size of ``data`` must be bounded.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_create
