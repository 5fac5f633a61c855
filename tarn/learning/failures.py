"""Predict container failure from the features available at container start."""

import math
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    exp,
    greatest,
    lit,
    ln,
    log1p,
    try_divide,
)

from tarn.functions.columns import holds
from tarn.functions.numbers import sum_or_zero
from tarn.functions.times import elapsed_seconds, timestamp_ntz_lit
from tarn.operators.ordered import scan, total
from tarn.plans.workspace import checkpoint
from tarn.sources.versions import SnapshotTable
from tarn.usage.limits import MIN_MEMORY_MB, QUEUES

_L2_PENALTY = 0.01
_MIN_PROBABILITY = 1e-15


def features() -> dict[str, Column]:
    """Return the feature columns available at container start, keyed by name.

    Features are never null. The queue is one-hot encoded, with all zeros for an unknown queue.
    """

    def log_transform(col: Column) -> Column:
        return log1p(greatest(col.cast("double"), lit(0.0)))

    feature_cols = {
        **{f"queue_{name}": holds(F.col("queue") == name) for name in QUEUES},
        "is_master": holds(F.col("is_master")),
        "log_memory": log_transform(coalesce("memory_mb", lit(MIN_MEMORY_MB))),
        "log_vcores": log_transform(coalesce("vcores", lit(1))),
        "log_wait": log_transform(elapsed_seconds("requested_at", "started_at")),
    }
    return {name: col.cast("double") for name, col in feature_cols.items()}


@dataclass(frozen=True)
class FailureModel:
    """Logistic regression model over the columns returned by ``features``."""

    intercept: float
    coefficients: dict[str, float]

    def probability(self) -> Column:
        feature_cols = features()
        terms = [
            feature_cols[name] * weight for name, weight in self.coefficients.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def fit_failure_model(containers_df: DataFrame) -> FailureModel:
    """Fit a logistic regression on containers with a boolean ``failed`` label.

    If the data has only one class, return an intercept-only model that predicts the
    Laplace-smoothed failure rate (one failure and one success added).
    """
    feature_cols = features()
    train_df = checkpoint(
        containers_df.select(
            array_to_vector(array(*feature_cols.values())).alias("features"),
            F.col("failed").cast("double").alias("label"),
        )
    )
    num_rows, num_failures = train_df.agg(count("*"), sum_or_zero("label")).first()
    if num_failures in (0, num_rows):
        return FailureModel(
            math.log((num_failures + 1) / (num_rows - num_failures + 1)), {}
        )
    model = LogisticRegression(regParam=_L2_PENALTY, maxIter=30, tol=1e-5).fit(train_df)
    return FailureModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )


def quality(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute the exact ROC AUC and the mean log loss over the labelled rows."""
    label_counts_df = (
        scored_df.where(F.col("failed").isNotNull())
        .groupBy("probability")
        .agg(count_if("failed").alias("bad"), count_if(~F.col("failed")).alias("good"))
    )
    positives = F.col("bad").cast("double")
    negatives = F.col("good")
    probability = F.col("probability")

    def neg_log_likelihood(prob: Column) -> Column:
        return -ln(greatest(prob, lit(_MIN_PROBABILITY)))

    concordant_pairs = F.sum(positives * (F.col("good_so_far") - negatives / 2))
    loss = F.sum(
        positives * neg_log_likelihood(probability)
        + negatives * neg_log_likelihood(1 - probability)
    )
    metrics_df = scan(
        label_counts_df, [], ["probability"], good_so_far=total("good")
    ).agg(
        sum_or_zero(F.col("bad") + negatives).alias("labelled"),
        try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "area_under_roc"
        ),
        try_divide(loss, F.sum(positives + negatives)).alias("log_loss"),
    )
    return metrics_df.first().asDict()


def train_and_score_containers(
    containers_df: DataFrame, cutoff: datetime, output_path: str
) -> DataFrame:
    """Train on started containers requested before ``cutoff`` and score the later ones.

    Scores are written as a new table version at ``output_path``. The version's notes store the
    ``FailureModel`` fields under 'model' and the evaluation metrics under 'quality'.
    """
    started_df = containers_df.where(F.col("started_at").isNotNull()).withColumn(
        "failed", F.col("exit_code") != 0
    )
    is_before_cutoff = F.col("requested_at") < timestamp_ntz_lit(cutoff)
    model = fit_failure_model(
        started_df.where(is_before_cutoff & F.col("failed").isNotNull())
    )
    scores_df = started_df.where(~is_before_cutoff).select(
        "container_id", "failed", model.probability().alias("probability")
    )
    table = SnapshotTable(containers_df.sparkSession, output_path)
    version = table.write(
        scores_df,
        notes={"model": asdict(model)},
        review=lambda df: {"quality": quality(df)},
    )
    return table.read(version)
