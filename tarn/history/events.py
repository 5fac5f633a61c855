"""Parse Spark event log lines into typed events.

Each job specifies the fields it needs. Only those are parsed, and only from lines that may match
the requested event kinds, so the raw text is never shuffled.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_distinct,
    get,
    lit,
    map_keys,
    map_values,
    posexplode,
    regexp_replace,
    reverse,
    schema_of_variant,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tarn.functions.columns import any_of
from tarn.functions.json_objects import (
    tag_json_strings,
    marked_type,
    strip_string_tag,
    with_json_object,
)
from tarn.functions.times import from_epoch_millis
from tarn.operators.latest import first_per_key
from tarn.plans.sizing import spread
from tarn.sources.screened import ValidatedTable

POSITION_COLUMNS = ["file_no", "line_no"]
LINE_KEY = ["app_id", *POSITION_COLUMNS]

FieldSpec = tuple[DataType, *tuple[str, ...]]
_LONG, _TEXT = LongType(), StringType()

# Data type and JSON path of each field in Spark's event log format. Times are epoch milliseconds.
FIELDS: dict[str, FieldSpec] = {
    "app_name": (_TEXT, "App Name"),
    "user_name": (_TEXT, "User"),
    "timestamp": (_LONG, "Timestamp"),
    "job_id": (_LONG, "Job ID"),
    "submitted": (_LONG, "Submission Time"),
    "completed": (_LONG, "Completion Time"),
    "stage_ids": (ArrayType(_TEXT), "Stage IDs"),
    "job_result": (_TEXT, "Job Result", "Result"),
    "completed_stage_id": (_LONG, "Stage Info", "Stage ID"),
    "parent_ids": (ArrayType(_TEXT), "Stage Info", "Parent IDs"),
    "stage_submitted": (_LONG, "Stage Info", "Submission Time"),
    "stage_completed": (_LONG, "Stage Info", "Completion Time"),
    "stage_id": (_LONG, "Stage ID"),
    "attempt": (IntegerType(), "Stage Attempt ID"),
    "reason": (_TEXT, "Task End Reason", "Reason"),
    "exception": (_TEXT, "Task End Reason", "Class Name"),
    "task_id": (_LONG, "Task Info", "Task ID"),
    "executor_id": (_TEXT, "Task Info", "Executor ID"),
    "host": (_TEXT, "Task Info", "Host"),
    "locality": (_TEXT, "Task Info", "Locality"),
    "launched": (_LONG, "Task Info", "Launch Time"),
    "finished": (_LONG, "Task Info", "Finish Time"),
    "failed": (BooleanType(), "Task Info", "Failed"),
    "run_ms": (_LONG, "Task Metrics", "Executor Run Time"),
    "gc_ms": (_LONG, "Task Metrics", "JVM GC Time"),
    "spill_bytes": (_LONG, "Task Metrics", "Disk Bytes Spilled"),
    "input_bytes": (_LONG, "Task Metrics", "Input Metrics", "Bytes Read"),
    "shuffle_read_bytes": (
        _LONG,
        "Task Metrics",
        "Shuffle Read Metrics",
        "Remote Bytes Read",
    ),
    "shuffle_write_bytes": (
        _LONG,
        "Task Metrics",
        "Shuffle Write Metrics",
        "Shuffle Bytes Written",
    ),
    "own_executor_id": (_TEXT, "Executor ID"),
    "executor_host": (_TEXT, "Executor Info", "Host"),
    "execution_id": (_LONG, "executionId"),
    "description": (_TEXT, "description"),
    "plan": (_TEXT, "physicalPlanDescription"),
    "time": (_LONG, "time"),
}

_LISTENER_PREFIX = "SparkListener"
_TIME_FIELDS = (
    "timestamp",
    "submitted",
    "completed",
    "time",
    "finished",
    "stage_completed",
)


def read_events(
    lines: DataFrame, kinds: Sequence[str], *field_names: str, **extra_fields: FieldSpec
) -> DataFrame:
    """Parse events of the given kinds, returning their position, ``kind`` and requested fields.

    Supports streaming input. Lines that are not a single complete JSON object are skipped.
    Duplicate lines are kept.
    """
    # An event name may contain \u escapes, which a substring match on the raw text would miss.
    candidates = lines.where(
        any_of(col("line").contains(substring) for substring in [*kinds, "\\u"])
    )
    fields = {
        "event": (_TEXT, "Event"),
        **{name: FIELDS[name] for name in field_names},
        **extra_fields,
    }
    short_name = substring_index("event", ".", -1)
    return (
        _with_fields(candidates, fields)
        .where(short_name.isin(*[_LISTENER_PREFIX + kind for kind in kinds]))
        .withColumn("kind", substr(short_name, lit(len(_LISTENER_PREFIX) + 1)))
        .drop("line", "event")
    )


def first_event_of_kind(kind: str, *field_names: str) -> Column:
    """Aggregate a group to the fields of its first event of ``kind``, or null if it has none."""
    return F.min(when(col("kind") == kind, struct(*POSITION_COLUMNS, *field_names)))


def read_tasks(
    lines: DataFrame, *field_names: str, **derived_columns: Column
) -> DataFrame:
    """Return one row per ended task, deduplicated by keeping its first ``TaskEnd`` event.

    ``derived_columns`` are computed before the shuffle, so their inputs need not be shuffled.
    """
    task_ends = read_events(spread(lines), ["TaskEnd"], "task_id", *field_names).dropna(
        subset="task_id"
    )
    task_ends = task_ends.drop("kind").withColumns(derived_columns)
    return first_per_key(
        task_ends, ["app_id", "task_id"], POSITION_COLUMNS, flat=True
    ).drop(*POSITION_COLUMNS)


def load_events(lines: DataFrame, destination: str) -> DataFrame:
    """Write deduplicated lines to a ``ValidatedTable`` and read back the accepted events.

    Events of any kind are accepted. Other lines are quarantined with their position and raw text.
    """
    field_names = [
        *_TIME_FIELDS,
        "job_id",
        "stage_id",
        "completed_stage_id",
        "task_id",
        "execution_id",
    ]
    fields = {
        "event": (VariantType(), "Event"),
        **{name: FIELDS[name] for name in field_names},
    }
    is_event = schema_of_variant("event") == "STRING"
    kind = regexp_replace(
        substring_index(col("event").cast("string"), ".", -1),
        rf"\A{_LISTENER_PREFIX}",
        "",
    )
    parsed = _with_fields(spread(lines), fields).select(
        *LINE_KEY,
        when(is_event, kind).alias("event_kind"),
        from_epoch_millis(coalesce(*_TIME_FIELDS)).alias("event_time"),
        "job_id",
        coalesce("stage_id", "completed_stage_id").alias("stage_id"),
        "task_id",
        "execution_id",
        when(is_event, None).otherwise(col("line")).alias("line"),
    )
    table = ValidatedTable(lines.sparkSession, destination)
    table.write(parsed.distinct(), col("event_kind").isNotNull())
    return table.accepted().drop("line")


def profile_event_fields(lines: DataFrame) -> DataFrame:
    """Count occurrences of each top-level field by event name and JSON type.

    No schema is assumed. Each line is reduced to its field names and types, and these schemas are
    counted per application before being exploded into one row per field.
    """
    records = with_json_object(
        spread(lines), "record", tag_json_strings(col("line")), MapType(_TEXT, _TEXT)
    )
    # Reverse the arrays: duplicate keys use the last value, but array_position finds the first.
    names = reverse(map_keys("record"))
    values = reverse(map_values("record"))
    field_arrays = records.select(
        *LINE_KEY, names.alias("names"), values.alias("values")
    )

    def index_of(name: Column | str) -> Column:
        return (array_position("names", name) - 1).cast("int")

    schema_counts = (
        field_arrays.select(
            *LINE_KEY,
            get("values", index_of("sEvent")).alias("event"),
            "names",
            transform("values", marked_type).alias("types"),
        )
        .groupBy("event", "names", "types", "app_id")
        .agg(count_distinct(*POSITION_COLUMNS).alias("records"))
    )
    return (
        schema_counts.select("*", posexplode("names").alias("index", "name"))
        .where(col("index") == index_of(col("name")))
        .where(get("types", index_of("sEvent")) == "string")
        .groupBy(
            strip_string_tag(col("event")).alias("event_name"),
            strip_string_tag(col("name")).alias("field_name"),
            get("types", "index").alias("json_type"),
        )
        .agg(F.sum("records").alias("records"), count_distinct("app_id").alias("apps"))
    )


def _with_fields(lines: DataFrame, fields: Mapping[str, FieldSpec]) -> DataFrame:
    """Add one column per field; all are null if the line is not a single JSON object."""

    def extract_field(field: FieldSpec) -> Column:
        column = col("_event")
        for key in field[1:]:
            column = column.getField(key)
        return column

    parsed = with_json_object(
        lines, "_event", col("line"), _build_schema(fields.values())
    )
    return parsed.withColumns(
        {name: extract_field(field) for name, field in fields.items()}
    ).drop("_event")


def _build_schema(fields: Iterable[FieldSpec]) -> StructType:
    fields_by_root: dict[str, list[FieldSpec]] = {}
    for data_type, root, *subpath in fields:
        fields_by_root.setdefault(root, []).append((data_type, *subpath))
    schema = StructType()
    for name, subfields in fields_by_root.items():
        data_type, *subpath = subfields[0]
        schema.add(name, _build_schema(subfields) if subpath else data_type)
    return schema
