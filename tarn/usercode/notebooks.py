"""Run pandas-style analyses on full tables with Spark."""

from collections.abc import Callable, Sequence
from typing import TYPE_CHECKING

import pandas as pd
from pyspark.sql import DataFrame

if TYPE_CHECKING:
    import pyspark.pandas as ps

ROLLING_DAYS = 3
TREND_SCHEMA = (
    "cluster_id bigint, day date, containers bigint, day_change bigint, rolling_mean double, "
    "cumulative bigint, cluster_share double"
)


def apply_pandas_on_spark(
    df: DataFrame, index_col: str, func: Callable[["ps.DataFrame"], "ps.DataFrame"]
) -> DataFrame:
    """Apply ``func`` to the whole input as a pandas-on-Spark DataFrame.

    An existing column is used as the index, because generating a default index would cost an
    extra pass over the data. The result's index is converted back to columns.
    """
    result = func(df.pandas_api(index_col=index_col))
    return result.to_spark(index_col=list(result.index.names))


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a pandas DataFrame.

    Each group must fit in memory, so pre-aggregate the data with ``apply_pandas_on_spark``.
    """
    return df.groupBy(*keys).applyInPandas(func, schema)


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Like ``apply_to_groups``, for two DataFrames cogrouped by key; either side may be empty."""
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(func, schema)


def daily_counts(containers: "ps.DataFrame") -> "ps.DataFrame":
    """Count containers per cluster and request date, omitting days without requests."""
    containers = containers.assign(day=containers["requested_at"].dt.date)
    return containers.groupby(["cluster_id", "day"]).size().to_frame("containers")


def daily_trend(cluster: pd.DataFrame) -> pd.DataFrame:
    """Zero-fill missing days in one cluster's ``daily_counts`` and add trend metrics."""
    days = pd.DatetimeIndex(cluster["day"], dtype="datetime64[s]")
    counts = (
        cluster.set_index(days)["containers"].sort_index().asfreq("D", fill_value=0)
    )
    return pd.DataFrame(
        {
            "cluster_id": cluster["cluster_id"].iloc[0],
            "day": counts.index.date,
            "containers": counts,
            "day_change": counts.astype("Int64").diff(),
            "rolling_mean": counts.rolling(ROLLING_DAYS, min_periods=1).mean(),
            "cumulative": counts.cumsum(),
            "cluster_share": counts / counts.sum(),
        }
    )
