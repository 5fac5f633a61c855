"""Entry points that run the log reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tarn.logs import records, signatures, templates
from tarn.plans.workspace import new_scratch_path
from tarn.sources.tables import read_table
from tarn.sources.versions import publish


def load_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs into a table with one row per record, including its stack trace."""
    records_df = records.assemble_records(read_table(spark, data_dir, "log_lines"))
    return publish(records_df, new_scratch_path(spark, "log_records"))


def log_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of the records at or above their logger's configured level."""
    return records.count_hourly_levels(read_table(spark, data_dir, "log_lines"))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring errors by grouping messages with their paths and numbers masked."""
    return signatures.count_signatures(read_table(spark, data_dir, "log_lines"))


def mine_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from all log messages and flag the rare and new ones."""
    return templates.build_template_report(read_table(spark, data_dir, "log_lines"))
