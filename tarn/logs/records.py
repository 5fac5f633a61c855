"""Parse log lines into multiline log records.

A record starts with a header line, ``yy/MM/dd HH:mm:ss LEVEL Logger: message``, and continues
until the next header, so a stack trace stays in the same record as its error.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    get,
    lit,
    regexp_extract,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tarn.functions.numbers import or_zero
from tarn.functions.times import HOUR, floor_time
from tarn.operators.ordered import running_max, first_in_series, scan

LINE_KEYS = ["log_file", "line_no"]
LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")

# Minimum level for each logger, as set in the clusters' logging configuration.
ROOT_THRESHOLD = "ERROR"
LOGGER_THRESHOLDS = {
    "org.apache.hadoop.hive.metastore.RetryingHMSHandler": "FATAL",
    "org.apache.hadoop.hive.ql.exec.FunctionRegistry": "ERROR",
    "org.apache.parquet": "ERROR",
    "org.apache.spark.repl.Main": "WARN",
    "org.apache.spark.repl.SparkILoop$SparkILoopInterpreter": "INFO",
    "org.apache.spark.repl.SparkIMain$exprTyper": "INFO",
    "org.spark_project.jetty": "WARN",
    "org.spark_project.jetty.util.component.AbstractLifeCycle": "ERROR",
    "parquet": "ERROR",
}

_HEADER_PATTERN = rf"\A(\d\d/\d\d/\d\d \d\d:\d\d:\d\d) (?:{'|'.join(LEVELS)}) [^ :]+: "
_HEADER_FIELDS = ["logged_at", "level", "short_logger", "message"]


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return the header lines with their parsed fields as extra columns. Duplicates are kept."""
    fields = split("line", " ", 5)
    return lines.where(parse_header_time().isNotNull()).withColumns(
        {
            "logged_at": parse_header_time(),
            "level": get(fields, 2),
            "short_logger": substring_index(get(fields, 3), ":", 1),
            "message": get(fields, 4),
        }
    )


def parse_error_headers(lines: DataFrame) -> DataFrame:
    may_be_error = col("line").contains(" ERROR ") | col("line").contains(" FATAL ")
    return parse_headers(lines.where(may_be_error)).where(
        col("level").isin("ERROR", "FATAL")
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return one row per record, with its continuation lines concatenated in ``detail``.

    Lines before a file's first header form a separate record, with ``parsed`` false.
    The scan that assigns lines to headers carries only line keys and continuation text.
    """
    is_header = col("text").isNull()
    projected = lines.select(
        *LINE_KEYS, when(parse_header_time().isNull(), col("line")).alias("text")
    )
    with_header_no = scan(
        projected.distinct(),
        ["log_file"],
        ["line_no"],
        header_no=running_max(when(is_header, col("line_no"))),
        first_no=first_in_series("line_no"),
    )
    sorted_lines = sort_array(collect_list(struct(col("line_no").alias("no"), "text")))
    detail = array_join(sorted_lines["text"], "\n")
    details = (
        with_header_no.where(~is_header)
        .groupBy("log_file", coalesce("header_no", "first_no").alias("record_no"))
        .agg(count("*").alias("extra_lines"), detail.alias("detail"))
        .withColumnRenamed("record_no", "line_no")
    )
    headers = parse_headers(lines).select(*LINE_KEYS, *_HEADER_FIELDS).distinct()
    return headers.join(details, LINE_KEYS, "full").select(
        *LINE_KEYS,
        col("logged_at").isNotNull().alias("parsed"),
        *_HEADER_FIELDS,
        or_zero("extra_lines").alias("extra_lines"),
        "detail",
    )


def count_hourly_levels(
    lines: DataFrame,
    thresholds: Mapping[str, str] = LOGGER_THRESHOLDS,
    root_threshold: str = ROOT_THRESHOLD,
) -> DataFrame:
    """Count the records at or above their logger's threshold, per hour, logger and level.

    A logger inherits the threshold of its nearest configured ancestor in the dotted hierarchy.
    """
    logger = col("logger")
    prefix_thresholds = [
        when(
            (logger == name) | logger.startswith(f"{name}."),
            LEVELS.index(thresholds[name]),
        )
        for name in sorted(thresholds, key=len, reverse=True)
    ]
    threshold = coalesce(*prefix_thresholds, lit(LEVELS.index(root_threshold)))
    severity = array_position(lit(list(LEVELS)), col("level")) - 1
    return (
        parse_headers(lines)
        .where(severity >= threshold)
        .groupBy(floor_time("logged_at", HOUR).alias("hour_start"), "logger", "level")
        .agg(count_distinct(*LINE_KEYS).alias("records"))
    )


def parse_header_time() -> Column:
    """Parse a header line's timestamp. Returns null for other lines and invalid timestamps."""
    timestamp_str = translate(regexp_extract("line", _HEADER_PATTERN, 1), "/", "-")
    return concat(lit("20"), timestamp_str).try_cast("timestamp_ntz")
