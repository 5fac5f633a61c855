"""Strict parsing of lines that should each contain exactly one JSON object.

By default, ``from_json`` returns partial results for truncated lines, ignores trailing
content after the first value, and accepts single quotes.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    left,
    lit,
    regexp_replace,
    size,
    substr,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

_CORRUPT_RECORD_COLUMN = "_fault"
# Random field names prevent an input line from closing the envelope and forging the sentinel.
_VALUES = f"v{secrets.token_hex(8)}"
_END = f"e{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    "s": "string",
    "t": "boolean",
    "f": "boolean",
}


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: DataType
) -> DataFrame:
    """Parse ``text`` into ``output_col``, or null unless it is exactly one well-formed object.

    A field that does not match ``schema`` becomes null without affecting the others. Valid
    lines are parsed once; only corrupt records are parsed again, to distinguish type
    mismatches from syntax errors.
    """
    parsed = col("_parsed")
    value = get(parsed[_VALUES], 0)
    sentinel = get(parsed[_VALUES], 1)
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField(_END, BooleanType())])
        value = value.dropFields(_END)
    syntax_check = _parse_with_sentinel(text, StructType().add(_END, BooleanType()))
    is_well_formed = (
        sentinel[_END].isNotNull()
        & (size(parsed[_VALUES]) == 2)
        & (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            | syntax_check[_CORRUPT_RECORD_COLUMN].isNull()
        )
    )
    # The explode blocks predicate pushdown, so downstream filters do not re-parse the text.
    return (
        df.withColumn("_parsed", explode(array(_parse_with_sentinel(text, schema))))
        .withColumn(output_col, when(is_well_formed, value))
        .drop("_parsed")
    )


def tag_json_strings(text: Column) -> Column:
    """Prefix every JSON string, including object keys, with an ``s`` tag.

    This keeps ``"5"`` and ``5`` distinct when parsed as a map of strings. See ``marked_type``.
    """
    return regexp_replace(text, _STRING_TOKEN, '"s$1"')


def strip_string_tag(tagged: Column) -> Column:
    return substr(tagged, lit(2))


def marked_type(value: Column) -> Column:
    """Return the JSON type of a value parsed as a string from ``tag_json_strings`` output."""
    first_char = left(value, lit(1))
    type_cases = [
        when(first_char == char, name)
        for char, name in _TYPE_BY_FIRST_CHARACTER.items()
    ]
    return coalesce(when(value.isNull(), "null"), *type_cases, lit("number"))


def _parse_with_sentinel(text: Column, schema: DataType) -> Column:
    """Parse the text wrapped in an array and followed by a sentinel.

    The sentinel is the second element only if the text is exactly one complete value.
    """
    envelope_schema = (
        StructType()
        .add(_VALUES, ArrayType(schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    wrapped_json = concat(lit(f'{{"{_VALUES}":['), text, lit(f',{{"{_END}":true}}]}}'))
    return from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)
