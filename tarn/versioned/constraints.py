"""Schema enforcement and constraint validation on write."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when
from pyspark.sql.types import StructType

from tarn.functions.columns import any_of, holds
from tarn.functions.text import empty_to_null
from tarn.sources.screened import ValidatedTable
from tarn.sources.versions import conform_to_schema
from tarn.usage.limits import MAX_MEMORY_MB, MAX_VCORES, MIN_MEMORY_MB, QUEUES


def write_validated(
    df: DataFrame,
    schema: StructType,
    violations: Mapping[str, Column],
    destination: str,
) -> ValidatedTable:
    """Write valid rows, and quarantine invalid rows with a ``broken_rules`` column.

    ``violations`` maps each rule name to the condition that violates it. The entire input is
    rejected if it has unknown columns or types that do not match ``schema``.
    """
    violated_rules = concat_ws(
        ",", *[when(violations[name], name) for name in sorted(violations)]
    )
    flagged_df = conform_to_schema(df, schema).withColumn(
        "broken_rules", empty_to_null(violated_rules)
    )
    table = ValidatedTable(df.sparkSession, destination)
    table.write(flagged_df, col("broken_rules").isNull())
    return table


def allocation_violations() -> dict[str, Column]:
    """Return the violation condition for each container allocation rule."""
    queue, vcores = col("queue"), col("vcores")
    over_queue_limit = any_of(
        (queue == name) & (vcores > limits.max_vcores)
        for name, limits in QUEUES.items()
    )
    return {
        "memory": ~holds(col("memory_mb").between(MIN_MEMORY_MB, MAX_MEMORY_MB)),
        "queue": ~holds(queue.isin(*QUEUES)),
        "times": (col("started_at") < col("requested_at"))
        | (col("ended_at") < col("started_at")),
        "user": col("user_name").isNull(),
        "vcores": ~holds(vcores.between(1, MAX_VCORES)) | over_queue_limit,
    }
