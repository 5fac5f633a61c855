"""Column-level profiling statistics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import AtomicType, DataType, TimestampNTZType

from tarn.functions.columns import any_of
from tarn.functions.numbers import or_zero, sum_or_zero
from tarn.functions.times import format_micros


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the row count, null count, exact distinct count, min and max of each column.

    Profiles all non-nested columns by default. The table is scanned once and unpivoted into
    one value column per data type, so that values keep their native sort order.
    """
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
    column_types = {name: df.schema[name].dataType for name in columns}
    value_cols = {
        f"_slot{i}": dtype
        for i, dtype in enumerate(dict.fromkeys(column_types.values()))
    }

    def to_unpivot_struct(name: str) -> Column:
        values = [
            (
                F.col(name) if dtype == column_types[name] else lit(None).cast(dtype)
            ).alias(col)
            for col, dtype in value_cols.items()
        ]
        return struct(lit(name).alias("column_name"), *values)

    def aggregate_as_string(agg_func: Callable[[str], Column]) -> Column:
        return coalesce(
            *[
                _cast_to_string(agg_func(col), dtype)
                for col, dtype in value_cols.items()
            ]
        )

    has_value = any_of(F.col(col).isNotNull() for col in value_cols)
    stats_df = (
        df.select(inline(array(*map(to_unpivot_struct, columns))))
        .groupBy("column_name", *value_cols)
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_or_zero(when(~has_value, F.col("count"))).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            aggregate_as_string(F.min).alias("min_value"),
            aggregate_as_string(F.max).alias("max_value"),
        )
    )
    # Left join from the column names so that an empty table still yields one row per column.
    names_df = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    counts = {
        name: or_zero(name) for name in ("row_count", "null_count", "distinct_count")
    }
    return names_df.join(stats_df, "column_name", "left").withColumns(counts)


def _cast_to_string(value: Column, dtype: DataType) -> Column:
    return (
        format_micros(value)
        if isinstance(dtype, TimestampNTZType)
        else value.cast("string")
    )
