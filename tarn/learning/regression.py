"""Ordinary least squares regression and a task run time model built on it."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, sqrt

from tarn.functions.times import EPOCH
from tarn.history.events import read_tasks
from tarn.history.tasks import SUCCESS
from tarn.plans.workspace import checkpoint
from tarn.sources.versions import SnapshotTable

TASK_FEATURE_COLUMNS = ("input_bytes", "shuffle_read_bytes", "shuffle_write_bytes")
# Treat features that are collinear up to rounding error as exactly collinear.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """Linear regression model. With no training rows, the intercept and predictions are null."""

    intercept: float | None
    coefficients: dict[str, float]

    def predict(self) -> Column:
        terms = [col(name) * weight for name, weight in self.coefficients.items()]
        return sum(terms, lit(self.intercept).cast("double"))


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a linear model from means and covariances computed in a single pass over the data.

    Constant or collinear features are allowed; the minimum-norm solution is used.
    """
    columns = [*feature_cols, label_col]
    means, covariances = df.agg(
        array(*map(avg, columns)),
        array(*[array(*[covar_pop(a, b) for b in columns]) for a in feature_cols]),
    ).first()
    if means[-1] is None:
        return LinearModel(None, {})
    feature_cov = np.array(covariances)[:, :-1]
    label_cov = np.array(covariances)[:, -1]
    scale = np.sqrt(np.diag(feature_cov))
    scale[scale == 0] = 1
    correlations = feature_cov / np.outer(scale, scale)
    weights = (
        np.linalg.lstsq(correlations, label_cov / scale, rcond=_RANK_TOLERANCE)[0]
        / scale
    )
    intercept = float(means[-1] - weights @ means[:-1])
    return LinearModel(intercept, dict(zip(feature_cols, weights.tolist())))


def score_task_runtimes(
    log_lines_df: DataFrame, cutoff: datetime, output_path: str
) -> DataFrame:
    """Regress run time on data volumes for tasks launched before ``cutoff`` and score all tasks.

    Scores are written as a new table version at ``output_path``. The version's notes store the
    ``LinearModel`` fields under 'model' and the error metrics for later tasks under 'held_out'.
    """
    cutoff_ms = (cutoff - EPOCH) // timedelta(milliseconds=1)
    tasks_df = checkpoint(
        read_tasks(log_lines_df, "reason", "launched", "run_ms", *TASK_FEATURE_COLUMNS)
        .where(col("reason") == SUCCESS)
        .dropna(subset=["launched", "run_ms"])
        .fillna(0, list(TASK_FEATURE_COLUMNS))
        .select(
            "app_id",
            "task_id",
            (col("launched") < cutoff_ms).alias("in_training"),
            col("run_ms").alias("actual_ms"),
            *TASK_FEATURE_COLUMNS,
        )
    )
    model = fit_least_squares(
        tasks_df.where("in_training"), TASK_FEATURE_COLUMNS, "actual_ms"
    )

    def evaluate_holdout(scored_df: DataFrame) -> dict:
        error = col("predicted_ms") - col("actual_ms")
        metrics_df = scored_df.where(~col("in_training")).agg(
            count("*").alias("tasks"),
            avg(F.abs(error)).alias("mean_absolute_ms"),
            sqrt(avg(error * error)).alias("root_mean_square_ms"),
        )
        return {"held_out": metrics_df.first().asDict()}

    table = SnapshotTable(log_lines_df.sparkSession, output_path)
    scores_df = tasks_df.withColumn("predicted_ms", model.predict()).drop(
        *TASK_FEATURE_COLUMNS
    )
    return table.read(
        table.write(scores_df, notes={"model": asdict(model)}, review=evaluate_holdout)
    )
