"""Apply user-defined Python functions to rows, batches and groups."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    pandas_udf,
    spark_partition_id,
    struct,
    udf,
    udtf,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tarn.functions.columns import to_lossless_json
from tarn.operators.joins import lookup_join
from tarn.operators.ordered import BLOCK, split_into_blocks
from tarn.plans.workspace import checkpoint

WeightedOrderStatistic = Callable[[np.ndarray, np.ndarray], float]
BLOCK_VALUES = 2**18
_MERGE_BUCKETS = 256


@dataclass(frozen=True)
class MergeableAggregate:
    """A three-phase aggregate whose result must not depend on how a group is partitioned.

    ``partial`` reduces a subset of a group's rows, one array per input, to a small state.
    ``merge`` combines two states in any order, and ``finish`` converts the final state to a value
    of type ``returns``. For multiple results, use a struct type and return a tuple.
    """

    partial: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    returns: str


def register_scalar_udf(
    spark: SparkSession, name: str, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Register a scalar UDF for use in SQL, and return it for use with the DataFrame API."""
    return spark.udf.register(name, udf(func, return_type, useArrow=True))


def register_udtf(
    spark: SparkSession, name: str, handler: type, return_type: str
) -> None:
    """Register a class whose ``eval`` yields rows as a UDTF, callable as ``LATERAL name(...)``."""
    # Arrow would build a tiny batch for each input row's results, which is several times slower.
    spark.udtf.register(name, udtf(handler, returnType=return_type, useArrow=False))


def apply_batch_udf(
    df: DataFrame, func: Callable[..., pd.DataFrame], return_type: str, *input_cols: str
) -> DataFrame:
    """Replace the input columns with the output columns of a vectorized function.

    ``func`` receives one Series per input column and returns a pandas DataFrame of the same
    length. Only the input columns are sent to Python.
    """

    def process_batch(*batch: pd.Series) -> pd.DataFrame:
        return func(*batch)

    results = pandas_udf(process_batch, StructType.fromDDL(return_type))(*input_cols)
    other_cols = [name for name in df.columns if name not in input_cols]
    return df.select(*other_cols, results.alias("_results")).select(
        *other_cols, "_results.*"
    )


def aggregate_mergeable(
    df: DataFrame,
    keys: Sequence[str],
    input_cols: Sequence[str],
    aggregate: MergeableAggregate,
    output_col: str,
    block_size: int = BLOCK_VALUES,
) -> DataFrame:
    """Apply a user-defined mergeable aggregate to groups of any size. Null keys form a group.

    Partial states are computed before the shuffle, from at most ``block_size`` rows each. They
    are merged in two stages, so no single task receives all the partial states of a large group.
    """

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = batch["label"].dictionary_encode().indices.to_numpy()
            order = np.argsort(group_ids, kind="stable")
            offsets = np.arange(len(order)) - np.searchsorted(
                group_ids[order], group_ids[order]
            )
            blocks = np.split(order, np.flatnonzero(offsets % block_size == 0))[1:]
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns[2:]
            ]
            states = [
                pickle.dumps(aggregate.partial(*(c[idx] for c in columns)))
                for idx in blocks
            ]
            block_keys = batch["group"].take(
                pa.array([idx[0] for idx in blocks], pa.int64())
            )
            yield pa.record_batch(
                {"group": block_keys, "state": pa.array(states, pa.binary())}
            )

    @pandas_udf("binary")
    def merge_states(states: pd.Series) -> bytes:
        return pickle.dumps(reduce(aggregate.merge, map(pickle.loads, states)))

    return_type = DataType.fromDDL(aggregate.returns)

    @arrow_udf(return_type)
    def finalize(groups: pa.Array) -> pa.Array:
        merged = (
            reduce(aggregate.merge, map(pickle.loads, states))
            for states in groups.to_pylist()
        )
        return pa.array(list(map(aggregate.finish, merged)), to_arrow_type(return_type))

    group_key = struct(*keys)
    aliased_cols = [col(name).alias(f"input_{i}") for i, name in enumerate(input_cols)]
    input_df = df.select(
        group_key.alias("group"),
        to_lossless_json(group_key).alias("label"),
        *aliased_cols,
    )
    return (
        input_df.mapInArrow(
            compute_partials,
            StructType([input_df.schema["group"]]).add("state", "binary"),
        )
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("group", "lane")
        .agg(merge_states("state").alias("state"))
        .groupBy("group")
        .agg(collect_list("state").alias("states"))
        .select("group.*", finalize("states").alias(output_col))
    )


def aggregate_weighted(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    statistic: WeightedOrderStatistic,
    output_col: str,
    block_size: int = BLOCK_VALUES,
) -> DataFrame:
    """Apply a user-defined order statistic, such as a weighted median, to groups of any size.

    ``statistic`` receives ascending values and their weights and must return one of the values.
    The result may depend on the total weight below and above a value, but not on how that weight
    is distributed. This avoids loading a whole group: the first pass selects among blocks of the
    sorted group, each collapsed to one value, and the second expands only the selected block.
    Both requirements are validated on every call, so an unsuitable function fails on small groups
    as well as large ones. Use ``aggregate_mergeable`` for means, sums and similar aggregates.

    Returns the keys, the row count as ``rows`` and the selected value as ``output_col``.
    """

    @pandas_udf(df.schema[value_col].dataType)
    def select_value(values: pd.Series, weights: pd.Series) -> float:
        order = np.argsort(values.to_numpy())
        return _apply_order_statistic(
            statistic, values.to_numpy()[order], weights.to_numpy()[order]
        )

    # A struct join key is null-safe: it equals itself even if its fields are null.
    histogram_df = df.groupBy(
        struct(*keys).alias("group"), col(value_col).alias("value")
    ).agg(F.sum(weight_col).alias("weight"), count("*").alias("rows"))
    values_df = checkpoint(
        split_into_blocks(histogram_df, ["group", "value"], block_size)
    )
    blocks_df = values_df.groupBy("group", BLOCK).agg(
        F.max("value").alias("value"),
        F.sum("weight").alias("weight"),
        F.sum("rows").alias("rows"),
    )
    selected_df = blocks_df.groupBy("group").agg(
        select_value("value", "weight").alias("chosen")
    )
    blocks_df = checkpoint(blocks_df.join(selected_df, "group"))
    is_selected = col("value") == col("chosen")
    expanded_df = lookup_join(
        values_df,
        blocks_df.where(is_selected).select("group", BLOCK),
        ["group", BLOCK],
        "semi",
    )
    return (
        expanded_df.unionByName(blocks_df.where(~is_selected), allowMissingColumns=True)
        .groupBy("group")
        .agg(select_value("value", "weight").alias(output_col))
        .join(blocks_df.groupBy("group").agg(F.sum("rows").alias("rows")), "group")
        .select("group.*", "rows", output_col)
    )


def _apply_order_statistic(
    statistic: WeightedOrderStatistic, values: np.ndarray, weights: np.ndarray
) -> float:
    selected = statistic(values, weights)
    indices = np.flatnonzero(values == selected)
    if len(indices):
        starts = np.unique([0, indices[0], min(indices[0] + 1, len(values) - 1)])
        collapsed = np.maximum.reduceat(values, starts), np.add.reduceat(
            weights, starts
        )
        if statistic(*collapsed) == selected:
            return selected
    raise ValueError("The aggregate is not an order statistic; make it a Mergeable")
