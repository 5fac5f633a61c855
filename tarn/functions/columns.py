"""Helpers for referencing columns, combining predicates, and serializing or hashing any type."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_
from types import UnionType

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

ColumnOrName = Column | str

_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def field_column(field: StructField) -> Column:
    """Return the field's column, quoting the name so that dots are treated literally."""
    return col("`" + field.name.replace("`", "``") + "`")


def to_lossless_json(nested_col: Column) -> Column:
    """Serialize to JSON losslessly. By default, Spark truncates timestamps to milliseconds."""
    return to_json(nested_col, _LOSSLESS_JSON)


def contains_type(data_type: DataType, target_type: type | UnionType) -> bool:
    """Return whether ``data_type`` is, or contains at any nesting level, a ``target_type``."""
    if isinstance(data_type, target_type):
        return True
    if isinstance(data_type, StructType):
        return any(contains_type(field.dataType, target_type) for field in data_type)
    if isinstance(data_type, MapType):
        return contains_type(data_type.keyType, target_type) or contains_type(
            data_type.valueType, target_type
        )
    return isinstance(data_type, ArrayType) and contains_type(
        data_type.elementType, target_type
    )


def hashable(field: StructField) -> Column:
    """Return the column, as JSON if it contains a map or variant, which Spark cannot hash."""
    value = field_column(field)
    return (
        to_lossless_json(value)
        if contains_type(field.dataType, MapType | VariantType)
        else value
    )
