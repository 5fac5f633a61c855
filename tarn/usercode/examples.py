"""Example user-defined functions, written without any Spark APIs."""

from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from tarn.usercode.functions import MergeableAggregate

VECTOR_SCORES_SCHEMA = "l2_norm double, top_position int, top_weight double"
HOUR_SEGMENTS_SCHEMA = (
    "hour_start timestamp_ntz, piece_no int, piece_start timestamp_ntz, piece_end timestamp_ntz, "
    "piece_ms bigint"
)
_UNITS = ("KiB", "MiB", "GiB", "TiB")


def readable_size(size: int | None) -> str | None:
    """Format a byte count, e.g. '1.5 KiB'. Truncates instead of rounding, so it never overstates."""
    if size is None or size < 0:
        return None
    if size < 1024:
        return f"{size} B"
    exponent = min((size.bit_length() - 1) // 10, len(_UNITS))
    integer_part, tenths = divmod(size * 10 // 1024**exponent, 10)
    return f"{integer_part}.{tenths} {_UNITS[exponent - 1]}"


def vector_scores(vectors: pd.Series) -> pd.DataFrame:
    """Compute the L2 norm, argmax and top softmax weight; null unless all elements are finite."""
    l2_norm, top_position, top_weight = np.full((3, len(vectors)), np.nan)
    dims = np.array(
        [0 if vector is None else len(vector) for vector in vectors], dtype=int
    )
    for dim in np.unique(dims[dims > 0]):
        row_indices = np.flatnonzero(dims == dim)
        matrix = np.stack(vectors.iloc[row_indices].to_list()).astype(np.float64)
        is_finite = np.isfinite(matrix).all(axis=1)
        row_indices = row_indices[is_finite]
        matrix = matrix[is_finite]
        l2_norm[row_indices] = np.linalg.norm(matrix, axis=1)
        top_position[row_indices] = matrix.argmax(axis=1)
        top_weight[row_indices] = 1 / np.exp(
            matrix - matrix.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return pd.DataFrame(
        {
            "l2_norm": l2_norm,
            "top_position": pd.array(top_position, "Int32"),
            "top_weight": top_weight,
        }
    )


def weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the smallest value whose cumulative weight is at least half of the total.

    ``values`` must be sorted in ascending order.
    """
    cumulative_weights = np.cumsum(weights)
    return values[
        np.argmax(cumulative_weights >= cumulative_weights[-1] - cumulative_weights)
    ]


def weighted_mean() -> MergeableAggregate:
    """Build a weighted mean aggregate over (values, weights); null if the total weight is zero."""
    return MergeableAggregate(
        partial=lambda values, weights: np.array(
            [np.dot(values, 1.0 * weights), weights.sum()]
        ),
        merge=np.add,
        finish=lambda sums: sums[0] / sums[1] if sums[1] else None,
        returns="double",
    )


def weighted_spread() -> MergeableAggregate:
    """Build an aggregate for row count, total weight, and weighted mean and standard deviation.

    Weights must be positive. Each partial state stores the sum of squared deviations from its own
    mean (M2), and states are merged with the parallel variance algorithm of Chan, Golub and
    LeVeque. This avoids catastrophic cancellation and gives exactly 0 for identical values.
    """

    def compute_partial_state(values: np.ndarray, weights: np.ndarray) -> tuple:
        total_weight = float(weights.sum())
        offsets = values - values[0]
        mean_offset = np.dot(weights, offsets) / total_weight
        return (
            len(values),
            total_weight,
            values[0] + mean_offset,
            np.dot(weights, (offsets - mean_offset) ** 2),
        )

    def merge_states(*states: tuple) -> tuple:
        counts, weights, means, m2_values = zip(
            *sorted(states, key=lambda state: -state[1])
        )
        weight_fraction = weights[1] / sum(weights)
        delta = means[1] - means[0]
        between_group_m2 = delta * delta * weights[0] * weight_fraction
        return (
            sum(counts),
            sum(weights),
            means[0] + delta * weight_fraction,
            sum(m2_values) + between_group_m2,
        )

    def finalize_state(state: tuple) -> tuple:
        count, total_weight, mean, m2 = state
        return count, total_weight, mean, np.sqrt(m2 / total_weight)

    return_schema = "rows bigint, weight double, mean double, deviation double"
    return MergeableAggregate(
        compute_partial_state, merge_states, finalize_state, return_schema
    )


class SplitByHour:
    """UDTF that splits a half-open time interval at hour boundaries."""

    def eval(self, start: datetime, end: datetime) -> Iterator[tuple]:
        segment_number = 0
        while start < end:
            segment_number += 1
            hour_start = start.replace(minute=0, second=0, microsecond=0)
            segment_end = hour_start + min(end - hour_start, timedelta(hours=1))
            yield hour_start, segment_number, start, segment_end, (
                segment_end - start
            ) // timedelta(milliseconds=1)
            start = segment_end
