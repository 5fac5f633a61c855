"""Entry points that fit the models on the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tarn.learning import failures, profiles, regression
from tarn.plans.workspace import new_scratch_path
from tarn.sources.tables import read_table

TRAINING_CUTOFF = datetime(2025, 3, 8)


def fit_task_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted run time per task, using linear regression on data volumes."""
    log_lines_df = read_table(spark, data_dir, "event_log_lines")
    return regression.score_task_runtimes(
        log_lines_df, TRAINING_CUTOFF, new_scratch_path(spark, "runtimes")
    )


def predict_container_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of weekend containers, training on the preceding days."""
    containers_df = read_table(spark, data_dir, "container_allocations")
    return failures.train_and_score_containers(
        containers_df, TRAINING_CUTOFF, new_scratch_path(spark, "failure_scores")
    )


def group_application_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster applications into five workload profiles by container count, memory and run time."""
    containers_df = read_table(spark, data_dir, "container_allocations")
    return profiles.cluster_applications(
        containers_df, new_scratch_path(spark, "application_profiles")
    )
