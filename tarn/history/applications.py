"""Application, job and SQL execution metrics from Spark event logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    lower,
    size,
    struct,
    trim,
    try_divide,
    try_subtract,
    when,
)
from pyspark.sql.types import StringType

from tarn.functions.numbers import or_zero, sum_or_zero
from tarn.functions.times import from_epoch_millis
from tarn.history.events import (
    POSITION_COLUMNS,
    first_event_of_kind,
    read_events,
    read_tasks,
)
from tarn.operators.latest import first_per_key, top_per_key
from tarn.usage.containers import has_run, run_millis

# Default Spark configuration on these clusters, used unless an application overrides it.
CLUSTER_DEFAULTS = {
    "spark.driver.memory": "512m",
    "spark.executor.cores": "1",
    "spark.executor.instances": "1",
    "spark.executor.memory": "512m",
    "spark.hadoop.dfs.replication": "1",
    "spark.sql.adaptive.enabled": "false",
    "spark.submit.deployMode": "client",
}


def jobs(lines: DataFrame) -> DataFrame:
    """Return one row per started job, with its completion time and result if logged."""
    events = read_events(
        lines,
        ["JobStart", "JobEnd"],
        "job_id",
        "submitted",
        "completed",
        "stage_ids",
        "job_result",
    )
    stage_count = when(col("stage_ids").isNotNull(), size("stage_ids"))
    paired_events = (
        events.dropna(subset="job_id")
        .withColumn("stage_count", stage_count)
        .groupBy("app_id", "job_id")
        .agg(
            first_event_of_kind("JobStart", "submitted", "stage_count").alias("start"),
            first_event_of_kind("JobEnd", "completed", "job_result").alias("end"),
        )
    )
    result = when(col("end").isNull(), "Unfinished").otherwise(col("end.job_result"))
    return paired_events.where(col("start").isNotNull()).select(
        "app_id",
        "job_id",
        from_epoch_millis("start.submitted").alias("submitted_at"),
        from_epoch_millis("end.completed").alias("completed_at"),
        try_subtract("end.completed", "start.submitted").alias("duration_ms"),
        result.alias("result"),
        "start.stage_count",
    )


def find_slowest_executions(lines: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` slowest completed SQL executions for each application."""
    start_event = "SQLExecutionStart"
    end_event = "SQLExecutionEnd"
    executions = (
        read_events(
            lines, [start_event, end_event], "execution_id", "time", "description"
        )
        .groupBy("app_id", "execution_id")
        .agg(
            first_event_of_kind(start_event, "time", "description").alias("start"),
            first_event_of_kind(end_event, "time").alias("end"),
        )
        .withColumn("duration_ms", try_subtract("end.time", "start.time"))
        .dropna(subset=["execution_id", "duration_ms"])
    )
    return top_per_key(
        executions, ["app_id"], [desc("duration_ms"), "execution_id"], top_n
    ).select(
        "app_id",
        "position",
        "execution_id",
        from_epoch_millis("start.time").alias("started_at"),
        "duration_ms",
        "start.description",
    )


def find_overridden_settings(
    lines: DataFrame, defaults: Mapping[str, str] = CLUSTER_DEFAULTS
) -> DataFrame:
    """Find each application's overridden or missing settings, ignoring case and padding."""
    column_to_setting = {f"setting{index}": name for index, name in enumerate(defaults)}
    fields = {
        column: (StringType(), "Spark Properties", name)
        for column, name in column_to_setting.items()
    }
    environments = first_per_key(
        read_events(lines, ["EnvironmentUpdate"], **fields),
        ["app_id"],
        POSITION_COLUMNS,
    )
    comparisons = [
        struct(
            lit(name).alias("setting"),
            lit(defaults[name]).alias("default_value"),
            col(column).alias("actual_value"),
        )
        for column, name in column_to_setting.items()
    ]
    return environments.select("app_id", inline(array(*comparisons))).where(
        ~lower(trim("actual_value")).eqNullSafe(lower("default_value"))
    )


def compute_efficiency(containers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each application's utilisation: task run time over reserved executor core time."""
    reserved_time = (
        containers.where(~col("is_master") & has_run())
        .groupBy("app_id")
        .agg(
            count("*").alias("containers"),
            F.sum(or_zero("vcores") * run_millis()).alias("reserved_core_ms"),
        )
    )
    task_time = (
        read_tasks(lines, "run_ms")
        .groupBy("app_id")
        .agg(count("*").alias("tasks"), sum_or_zero("run_ms").alias("task_run_ms"))
    )
    return reserved_time.join(task_time, "app_id", "full").withColumn(
        "utilisation", try_divide("task_run_ms", "reserved_core_ms")
    )
