"""File format readers and writers, with options for lossless round trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructType

from tarn.plans.workspace import make_unique_name
from tarn.sources.screened import ValidatedTable

RAW_RECORD_COL = "raw_record"

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
}
_FORMAT_OPTIONS = {
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": _TIMESTAMP_OPTIONS,
    "xml": {
        **_TIMESTAMP_OPTIONS,
        "rowTag": "record",
        "ignoreSurroundingSpaces": "false",
    },
    "orc": {"compression": "zstd"},
    "parquet": {"compression": "zstd"},
}


def export_files(
    df: DataFrame, output_dir: str, file_format: str, **options: str
) -> None:
    """Write the DataFrame to a new directory as CSV, JSON, XML, ORC or Parquet."""
    df.write.save(
        output_dir, file_format, **{**_FORMAT_OPTIONS[file_format], **options}
    )


def read_files(
    spark: SparkSession,
    input_dir: str,
    file_format: str,
    schema: StructType,
    **options: str,
) -> DataFrame:
    """Read files with an explicit schema. By default, a malformed record fails the job."""
    defaults = {**_FORMAT_OPTIONS[file_format], "mode": "FAILFAST"}
    if file_format == "csv":
        # An unquoted empty field is always null. With the default nullValue, a quoted empty
        # string would be too, so use a sentinel that does not occur in any file.
        defaults["nullValue"] = make_unique_name("null")
    return spark.read.load(input_dir, file_format, schema, **{**defaults, **options})


def load_files(
    spark: SparkSession,
    input_dir: str,
    file_format: str,
    schema: StructType,
    destination: str,
    **options: str,
) -> ValidatedTable:
    """Load CSV, JSON or XML files into a table.

    Records that do not match the schema are quarantined, with their text in ``RAW_RECORD_COL``.
    """
    records_df = read_files(
        spark,
        input_dir,
        file_format,
        StructType(list(schema)).add(RAW_RECORD_COL, StringType()),
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=RAW_RECORD_COL,
        **options,
    )
    table = ValidatedTable(spark, destination)
    table.write(records_df, col(RAW_RECORD_COL).isNull())
    return table
