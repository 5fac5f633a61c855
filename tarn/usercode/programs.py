"""Pipe a DataFrame through an external program."""

import shlex
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql.functions import translate

from tarn.functions.text import controls_to_spaces
from tarn.plans.workspace import make_unique_name
from tarn.warehouse.catalog import identifier, quote_sql_string

PATH_PARTS_SCHEMA = (
    "block_id bigint, depth int, zone string, file_name string, extension string"
)
_TAB_SEPARATED = r"ROW FORMAT DELIMITED FIELDS TERMINATED BY '\t'"


def pipe_through_command(df: DataFrame, command: str, schema: str) -> DataFrame:
    r"""Run a shell command on each partition and parse its stdout using ``schema``.

    Input and output rows are tab-separated UTF-8 lines with ``\N`` for null, so control characters
    and backslashes in input strings are replaced with spaces. The job fails if the command fails.
    """
    spark = df.sparkSession
    view = make_unique_name("piped")
    sanitized_cols = {
        name: translate(controls_to_spaces(name), "\\", " ")
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    df.withColumns(sanitized_cols).createTempView(view)
    try:
        return spark.sql(
            f"SELECT TRANSFORM ({', '.join(map(identifier, df.columns))}) {_TAB_SEPARATED} "
            f"USING {quote_sql_string(command)} AS ({schema}) {_TAB_SEPARATED} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def path_parser_command() -> str:
    """Return an awk command that parses paths. The script is inlined to avoid shipping a file."""
    program = resources.files(__package__).joinpath("path_facts.awk").read_text()
    return f"LC_ALL=C awk {shlex.quote(program)}"
