"""Helpers for JSON stored as ``variant``, which preserves all fields and types without a schema."""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    create_map,
    format_string,
    greatest,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    repeat,
    schema_of_variant,
    substr,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

Path = Sequence[str | int]

# Keep the last value of a duplicate key. Without this setting, Spark rejects the whole document.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# A random field name and sentinel prevent the input from escaping its envelope.
_VALUES = f"v{secrets.token_hex(8)}"
_END = f"e{secrets.token_hex(8)}"
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
_SCIENTIFIC_NOTATION_PATTERN = r"\A(-?)(\d)\.(\d*?)0*[eE]([+-]?\d+)\z"


def parse_object(text: Column) -> Column:
    """Parse the text as a variant, or return null unless it is exactly one valid JSON object."""

    def unwrap(envelope: Column) -> Column:
        is_well_formed = get_at_path(envelope, [_VALUES, 1]).try_cast("string") == _END
        return when(is_well_formed, get_at_path(envelope, [_VALUES, 0]))

    # Without the envelope, the parser would ignore trailing content after the first value.
    wrapped_json = concat(lit(f'{{"{_VALUES}":['), text, lit(f',"{_END}"]}}'))
    return when(
        text.rlike(r"\A\s*\{"), _evaluate_once(try_parse_json(wrapped_json), unwrap)
    )


def get_at_path(value: Column, path: Path) -> Column:
    """Return the value at a path of literal keys and array indexes.

    A missing path yields SQL null, not JSON null.
    """
    for segment in path:
        if isinstance(segment, int):
            value = try_variant_get(value, f"$[{segment}]", "variant")
        elif segment and not set(segment) & set('"?'):
            value = try_variant_get(value, f'$["{segment}"]', "variant")
        else:
            # Variant path syntax does not support escaping, so fall back to a map lookup.
            value = try_element_at(variant_to_map(value), lit(segment))
    return value


def variant_to_map(value: Column) -> Column:
    """Convert a JSON object to a map of variants. Returns null for other types."""
    return try_variant_get(value, "$", "map<string, variant>")


def variant_to_array(value: Column) -> Column:
    """Convert a JSON array to an array of variants. Returns null for other types."""
    return try_variant_get(value, "$", "array<variant>")


def json_type(value: Column) -> Column:
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = create_map(*[lit(name) for pair in _JSON_TYPES.items() for name in pair])
    return when(
        value.isNotNull(),
        coalesce(try_element_at(type_map, variant_type), lit("number")),
    )


def scalar_to_string(value: Column) -> Column:
    """Convert a JSON scalar to a string.

    Strings are unchanged, booleans become ``true`` or ``false``, numbers use their shortest
    plain decimal form, and nulls stay null.
    """
    is_double = schema_of_variant(value) == "DOUBLE"
    plain_decimal = _format_plain_decimal(value.try_cast("double"))
    return when(is_double, plain_decimal).otherwise(value.try_cast("string"))


def _format_plain_decimal(number: Column) -> Column:
    """Format a double as a round-trip decimal string without an exponent.

    A variant stores a number as a double only if it has an exponent or more than 38 digits.
    """
    candidates = [
        format_string(f"%.{precision}e", number) for precision in (14, 15, 16)
    ]
    shortest = coalesce(
        *[when(text.try_cast("double") == number, text) for text in candidates]
    )

    def expand_exponent(text: Column) -> Column:
        sign, lead_digit, tail_digits, exponent = (
            regexp_extract(text, _SCIENTIFIC_NOTATION_PATTERN, n) for n in range(1, 5)
        )
        point_offset = exponent.try_cast("int") + 1
        padding = [
            repeat(lit("0"), count)
            for count in (1 - point_offset, point_offset - 1 - length(tail_digits))
        ]
        digits = concat(padding[0], lead_digit, tail_digits, padding[1])
        integer_length = greatest(point_offset, lit(1))
        fraction = nullif(substr(digits, integer_length + 1), lit(""))
        formatted = concat(sign, concat_ws(".", left(digits, integer_length), fraction))
        return when(point_offset.isNull(), text).otherwise(formatted)

    return when(number == 0, "0").otherwise(_evaluate_once(shortest, expand_exponent))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
