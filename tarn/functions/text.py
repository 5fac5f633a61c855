"""Column expressions for strings and slash-separated paths."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    translate,
)

from tarn.functions.columns import ColumnOrName, column


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(column(text), lit(""))


def controls_to_spaces(text: ColumnOrName) -> Column:
    """Replace control characters with spaces, since delimited formats use them as separators."""
    return regexp_replace(text, r"[\x00-\x1f]", " ")


def extract_integer(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group as a long, or null if there is no match or it overflows."""
    return regexp_extract(text, pattern, 1).try_cast("long")


def path_segments(path: ColumnOrName) -> Column:
    return array_remove(split(path, "/"), "")


def parent_folder(path: ColumnOrName) -> Column:
    """Return the part of the path before the last slash, or ``/`` if that is empty."""
    basename_length = length(substring_index(path, "/", -1))
    folder = left(path, length(path) - basename_length - 1)
    return coalesce(empty_to_null(folder), lit("/"))


def is_under_folder(path: ColumnOrName, folder: str) -> Column:
    """Return whether the path is ``folder`` or a descendant. ``/data_old`` is not in ``/data``."""
    folder = folder.rstrip("/")
    if not folder:
        return lit(True)
    return (column(path) == folder) | column(path).startswith(folder + "/")
