"""MERGE: update, delete and insert rows by key, using an ordered list of clauses.

Conditions and assignments reference columns as ``target.column`` and ``source.column``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, get, lit, struct, when
from pyspark.sql.types import StructField

from tarn.functions.columns import any_of
from tarn.plans.sizing import rebalance_for_write
from tarn.plans.workspace import checkpoint
from tarn.sources.versions import SnapshotTable
from tarn.versioned.edits import begin_edit, validate_columns, with_derived_columns

_OUTCOME_COLUMN = "_outcome"
_COUNTED_OUTCOMES = ("inserted", "updated", "deleted")


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match the same target row."""


class MatchType(Enum):
    """Whether a merge key is present in the target, the source or both."""

    IN_BOTH = (True, True)
    IN_TARGET_ONLY = (True, False)
    IN_SOURCE_ONLY = (False, True)


@dataclass(frozen=True)
class MergeClause:
    found: MatchType
    outcome: str
    condition: Column | None = None
    values: Mapping[str, Column] = field(default_factory=dict)

    def applies(self) -> Column:
        in_target, in_source = self.found.value
        is_match = (col("target").isNotNull() == in_target) & (
            col("source").isNotNull() == in_source
        )
        return is_match if self.condition is None else is_match & self.condition


def update(
    match_type: MatchType, values: Mapping[str, Column], condition: Column | None = None
) -> MergeClause:
    """Build a clause that sets ``values`` on the target row, leaving other columns unchanged."""
    return MergeClause(_require_target(match_type), "updated", condition, values)


def delete(match_type: MatchType, condition: Column | None = None) -> MergeClause:
    return MergeClause(_require_target(match_type), "deleted", condition)


def insert(
    values: Mapping[str, Column], condition: Column | None = None
) -> MergeClause:
    """Build a clause that inserts unmatched source rows; unassigned columns are null."""
    return MergeClause(MatchType.IN_SOURCE_ONLY, "inserted", condition, values)


def assign_from_source(*columns: str) -> dict[str, Column]:
    return {name: col(f"source.{name}") for name in columns}


def merge(
    table: SnapshotTable,
    source_df: DataFrame,
    keys: Sequence[str],
    clauses: Sequence[MergeClause],
) -> dict[str, int]:
    """Merge ``source_df`` into the table as a new version and return the recorded row counts.

    The first matching clause is applied to each row. If none matches, a target row is kept and
    a source row is dropped. Null keys never match. Only partitions that contain a source key
    are rewritten, unless a clause uses ``MatchType.IN_TARGET_ONLY``.
    """
    for clause in clauses:
        validate_columns(table, clause.values)
    keys = list(keys)
    source_df = checkpoint(source_df)
    needs_full_scan = any(
        clause.found is MatchType.IN_TARGET_ONLY for clause in clauses
    )
    target_df, commit = begin_edit(
        table, "merge", None if needs_full_scan else source_df.select(*keys)
    )
    duplicate_keys_df = source_df.groupBy(*keys).count().where(col("count") > 1)
    if not duplicate_keys_df.isEmpty() and (
        conflict := duplicate_keys_df.join(target_df, keys, "semi").first()
    ):
        raise AmbiguousMergeError(
            f"More than one source row matches a target row: {conflict}"
        )

    clause_index = coalesce(
        *[when(clause.applies(), i) for i, clause in enumerate(clauses)]
    )
    outcome = coalesce(
        get(lit([clause.outcome for clause in clauses]), "clause"),
        when(col("target").isNotNull(), "kept"),
    )
    merged_df = (
        _full_outer_join(target_df, source_df, keys)
        .withColumn("clause", clause_index)
        .select(
            *[_merged(column, clauses) for column in target_df.schema],
            outcome.alias(_OUTCOME_COLUMN),
        )
    )
    # Observe the counts after the last shuffle so that retried tasks are not double-counted.
    observation = Observation()
    derived_df = with_derived_columns(table, merged_df)
    output_df = rebalance_for_write(derived_df, table.partition_columns()).observe(
        observation,
        *[
            count_if(col(_OUTCOME_COLUMN) == name).alias(name)
            for name in _COUNTED_OUTCOMES
        ],
    )
    commit(
        output_df.where(col(_OUTCOME_COLUMN) != "deleted").drop(_OUTCOME_COLUMN),
        lambda: observation.get,
    )
    return observation.get


def _merged(column: StructField, clauses: Sequence[MergeClause]) -> Column:
    value = col("target").getField(column.name)
    for clause_index, clause in enumerate(clauses):
        if column.name in clause.values:
            new_value = clause.values[column.name].cast(column.dataType)
            value = when(col("clause") == clause_index, new_value).otherwise(value)
    return value.alias(column.name)


def _full_outer_join(
    target_df: DataFrame, source_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Full outer join on ``keys``. Null-key rows bypass the join to avoid skewing one task."""
    has_null_key = any_of(col(key).isNull() for key in keys)
    left_df, right_df = (
        df.select(*keys, struct(*df.columns).alias(name))
        for name, df in (("target", target_df), ("source", source_df))
    )
    return (
        left_df.where(~has_null_key)
        .join(right_df.where(~has_null_key), keys, "full")
        .unionByName(left_df.where(has_null_key), allowMissingColumns=True)
        .unionByName(right_df.where(has_null_key), allowMissingColumns=True)
    )


def _require_target(match_type: MatchType) -> MatchType:
    if match_type is MatchType.IN_SOURCE_ONLY:
        raise ValueError("Only a row of the target can be updated or deleted")
    return match_type
