"""Entry points that run the job-history reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tarn.history import (
    applications,
    dependencies,
    events,
    executors,
    loose_records,
    tasks,
    triage,
)
from tarn.history.loose_records import PathQuery
from tarn.plans.workspace import new_scratch_path
from tarn.sources.tables import read_table, read_tables
from tarn.sources.versions import publish

EVENT_PATH_QUERIES = {
    "causes": PathQuery(
        ["Task End Reason", "Class Name"], {("Task Info", "Failed"): True}
    ),
    "parents": PathQuery(["Stage Info", "Parent IDs"]),
    "settings": PathQuery(["Spark Properties"]),
    "marks": PathQuery(["rows"]),
}


def load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readable events in one typed table; the other lines go to a quarantine."""
    return events.load_events(
        _read_event_lines(spark, data_dir), new_scratch_path(spark, "events")
    )


def event_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields and JSON types that each kind of event really has."""
    return events.profile_event_fields(_read_event_lines(spark, data_dir))


def job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job with its start, end, duration and result, unfinished ones too."""
    return applications.jobs(_read_event_lines(spark, data_dir))


def slowest_sql_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three slowest SQL executions of each application."""
    return applications.find_slowest_executions(_read_event_lines(spark, data_dir), 3)


def setting_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where applications ran with other settings than the cluster's defaults."""
    return applications.find_overridden_settings(_read_event_lines(spark, data_dir))


def application_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the core time that each application reserved went into its tasks."""
    containers = read_table(spark, data_dir, "container_allocations")
    return applications.compute_efficiency(
        containers, _read_event_lines(spark, data_dir)
    )


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task counts, duration quartiles, skew, shuffle and spill of each stage attempt."""
    return tasks.summarise_stage_attempts(_read_event_lines(spark, data_dir))


def executor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks, failures, garbage collection and data locality of each executor."""
    return tasks.summarise_executors(_read_event_lines(spark, data_dir))


def straggler_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hosts on which tasks run much longer than the rest of their stage."""
    return tasks.count_stragglers_by_host(_read_event_lines(spark, data_dir))


def failing_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hosts on which tasks fail, and across how many applications they do."""
    return tasks.count_failures_by_host(_read_event_lines(spark, data_dir))


def approx_task_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and tail of task durations for each locality."""
    return tasks.compute_duration_quantiles(_read_event_lines(spark, data_dir))


def stage_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest chain of work that leads to each stage."""
    return dependencies.compute_critical_paths(_read_event_lines(spark, data_dir))


def table_lineage_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each table is from a source table, by the SQL plans that were logged."""
    return dependencies.compute_lineage_depth(_read_event_lines(spark, data_dir))


def executor_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each executor lived and stood idle, and how many tasks were lost with it."""
    return executors.compute_executor_lifetimes(_read_event_lines(spark, data_dir))


def diagnose_failed_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application with failures, and the evidence from its events, containers and logs."""
    tables = read_tables(
        spark, data_dir, "event_log_lines", "container_allocations", "log_lines"
    )
    return publish(triage.diagnose_failures(*tables), new_scratch_path(spark, "triage"))


def query_event_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Causes of failure, stage parents and settings, counted in events stored without a schema."""
    lines = _read_event_lines(spark, data_dir)
    destination = new_scratch_path(spark, "event_records")
    records = loose_records.store_records(lines, events.LINE_KEY, destination)
    return loose_records.run_path_queries(records, EVENT_PATH_QUERIES)


def _read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log_lines")
