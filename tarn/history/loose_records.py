"""Store schemaless JSON records as variants and query them by path.

Each record is parsed once, on write. All queries then share a single table scan, and only the
selected values are flattened.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    map_entries,
    parse_json,
    struct,
    transform,
    when,
)

from tarn.functions import variants
from tarn.functions.columns import all_of
from tarn.functions.variants import Path, get_at_path, json_type, scalar_to_string
from tarn.plans.workspace import ChangelogTable
from tarn.session import temporary_settings
from tarn.sources.versions import publish

RECORD_COLUMN = "record"

Scalar = str | int | float | bool | None

_LEVELS_PER_PASS = 4


@dataclass(frozen=True)
class PathQuery:
    """A query for the value at ``path`` in records that match every path/value pair in ``where``.

    Matching is type-sensitive: ``True`` matches neither ``"true"`` nor ``1``, and None matches
    only an explicit null.
    """

    path: Path
    where: Mapping[tuple[str | int, ...], Scalar] = field(default_factory=dict)


def parse_path_queries(text: str) -> dict[str, PathQuery]:
    """Parse named queries from JSON like ``{"a": {"path": ["b"], "where": [[["c"], true]]}}``."""
    return {
        name: PathQuery(
            spec["path"], {tuple(path): value for path, value in spec.get("where", [])}
        )
        for name, spec in json.loads(text).items()
    }


def store_records(lines: DataFrame, keys: Sequence[str], destination: str) -> DataFrame:
    """Write each ``line`` that is a single JSON object as a variant ``record``, and read it back.

    Lines with the same keys are assumed to be identical and are deduplicated.
    """
    distinct_lines = lines.select(*keys, "line").distinct()
    parsed = array_compact(array(variants.parse_object(col("line"))))
    with temporary_settings(lines.sparkSession, variants.ALLOW_DUPLICATE_KEYS_CONF):
        return publish(
            distinct_lines.select(*keys, explode(parsed).alias(RECORD_COLUMN)),
            destination,
        )


def select_values(records: DataFrame, queries: Mapping[str, PathQuery]) -> DataFrame:
    """Return one row per query match, replacing ``record`` with the result columns.

    These are ``request`` (the query name), ``member`` (the path's last field name) and ``value``.
    """
    if not queries:
        raise ValueError("There is no request to answer")

    def build_result_struct(name: str, query: PathQuery) -> Column:
        matches_filters = all_of(
            _matches_at_path(path, expected) for path, expected in query.where.items()
        )
        member = next(
            (step for step in reversed(query.path) if isinstance(step, str)), None
        )
        return struct(
            lit(name).alias("request"),
            lit(member).cast("string").alias("member"),
            when(matches_filters, get_at_path(col(RECORD_COLUMN), query.path)).alias(
                "value"
            ),
        )

    values = inline(
        array(*[build_result_struct(name, query) for name, query in queries.items()])
    )
    return (
        records.select("*", values).drop(RECORD_COLUMN).where(col("value").isNotNull())
    )


def flatten(values: DataFrame) -> DataFrame:
    """Recursively flatten arrays and objects into scalars, each under its innermost field name.

    Each pass explodes a few nesting levels, and the next reads only values that are still nested.
    """
    is_nested = json_type(col("value")).isin("object", "array")

    def explode_levels(df: DataFrame) -> DataFrame:
        for _ in range(_LEVELS_PER_PASS):
            df = df.select(
                *values.drop("member", "value").columns, inline(_get_children())
            )
        return df.withColumn("_is_nested", is_nested)

    results = ChangelogTable(explode_levels(values))
    while not (nested := results.newest.where("_is_nested")).isEmpty():
        results.add(explode_levels(nested))
    return results.read().where(~col("_is_nested")).select(*values.columns)


def count_value_frequencies(scalars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count occurrences and distinct records for each query, field name and scalar value."""
    value = col("value")
    return scalars.groupBy(
        "request",
        "member",
        json_type(value).alias("json_type"),
        scalar_to_string(value).alias("value_text"),
    ).agg(
        count("*").alias("occurrences"), count_distinct(struct(*keys)).alias("records")
    )


def run_path_queries(records: DataFrame, queries: Mapping[str, PathQuery]) -> DataFrame:
    """Select, flatten and count matching values. All columns except ``record`` form the key."""
    return count_value_frequencies(
        flatten(select_values(records, queries)), records.drop(RECORD_COLUMN).columns
    )


def _matches_at_path(path: Path, expected_value: Scalar) -> Column:
    actual = get_at_path(col(RECORD_COLUMN), path)
    expected = parse_json(lit(json.dumps(expected_value)))
    is_same_type = json_type(actual) == json_type(expected)
    return is_same_type & scalar_to_string(actual).eqNullSafe(
        scalar_to_string(expected)
    )


def _get_children() -> Column:
    """Return ``(member, value)`` structs for a value's direct children, or for a scalar itself."""

    def build_child(member: Column, value: Column) -> Column:
        return struct(member.alias("member"), value.alias("value"))

    member, value = col("member"), col("value")
    return coalesce(
        transform(
            map_entries(variants.variant_to_map(value)),
            lambda e: build_child(e.key, e.value),
        ),
        transform(
            variants.variant_to_array(value),
            lambda element: build_child(member, element),
        ),
        array(build_child(member, value)),
    )
