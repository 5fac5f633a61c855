"""UPDATE, DELETE and replace-where operations on versioned tables.

Each operation counts the matching rows, reading only the columns in the condition, and writes
a new version without a shuffle. Only partitions that contain matching rows are rewritten. An
update or delete that matches no rows writes nothing.
A condition that evaluates to null is treated as false.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tarn.functions.columns import holds
from tarn.functions.numbers import BLOCK_BYTES
from tarn.plans.sizing import estimate_size_bytes
from tarn.sources.versions import SchemaMismatchError, SnapshotTable, conform_to_schema

Commit = Callable[[DataFrame, Callable[[], Mapping[str, int]]], None]

_DERIVED_COLUMNS_KEY = "derived"
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 2**14


def create_table(
    df: DataFrame, root: str, partition_by: Sequence[str] | Mapping[str, str] = ()
) -> SnapshotTable:
    """Create a table with ``df`` as its first version.

    ``partition_by`` lists existing columns, or maps derived columns to SQL expressions, such as
    the date of a timestamp or a ``bucket_expression``. Every edit recomputes the derived columns.
    """
    derived_columns = dict(partition_by) if isinstance(partition_by, Mapping) else {}
    table = SnapshotTable(df.sparkSession, root)
    if table.exists():
        raise FileExistsError(f"There is already a table at {root}")
    metadata = {
        "operation": "create",
        **({_DERIVED_COLUMNS_KEY: derived_columns} if derived_columns else {}),
    }
    table.write(
        _apply_expressions(df, derived_columns),
        partition_by=list(partition_by),
        notes=metadata,
    )
    return table


def bucket_expression(df: DataFrame, key: str) -> str:
    """Return a SQL expression that hashes ``key`` into buckets of about one block each."""
    num_buckets = min(
        max(estimate_size_bytes(df) // BLOCK_BYTES, _FEWEST_BUCKETS), _MOST_BUCKETS
    )
    return f"pmod(xxhash64(`{key}`), {num_buckets})"


def with_derived_columns(table: SnapshotTable, df: DataFrame) -> DataFrame:
    return _apply_expressions(
        df, table.notes(table.versions()[0]).get(_DERIVED_COLUMNS_KEY, {})
    )


def update(
    table: SnapshotTable, condition: Column, assignments: Mapping[str, Column]
) -> int:
    """Update the matching rows. All assignments are evaluated against the pre-update row."""
    validate_columns(table, assignments)
    updated_count, df, commit = _begin_edit_where(table, "update", condition)
    updated_columns = {
        name: when(condition, value.cast(df.schema[name].dataType)).otherwise(col(name))
        for name, value in assignments.items()
    }
    if updated_count:
        commit(df.withColumns(updated_columns), lambda: {"updated": updated_count})
    return updated_count


def delete(table: SnapshotTable, condition: Column) -> int:
    deleted_count, df, commit = _begin_edit_where(table, "delete", condition)
    if deleted_count:
        commit(df.where(~holds(condition)), lambda: {"deleted": deleted_count})
    return deleted_count


def replace_where(table: SnapshotTable, condition: Column, df: DataFrame) -> int:
    """Replace the rows matching ``condition`` with ``df`` and return the number of rows deleted.

    Fails without writing if a new row does not match, since a rerun would not replace that row.
    """
    deleted_count, existing_df, commit = _begin_edit_where(table, "replace", condition)
    new_df = conform_to_schema(df, existing_df.schema)
    if not new_df.where(~holds(condition)).isEmpty():
        raise ValueError(
            "Some of the new rows lie outside the slice that they are to replace"
        )
    commit(
        existing_df.where(~holds(condition)).unionByName(new_df),
        lambda: {"deleted": deleted_count},
    )
    return deleted_count


def begin_edit(
    table: SnapshotTable, operation: str, keys_df: DataFrame | None = None
) -> tuple[DataFrame, Commit]:
    """Return the table's rows and a function that commits the edited rows as the next version.

    The commit function takes a callback for the row counts to record after the write. It fails
    if the table was modified concurrently since the read. If ``keys_df`` is given, partitions
    that contain none of its keys are pruned from the returned rows and left unchanged.
    """
    version = table.latest_version()
    if keys_df is None:
        return table.read(version), _make_commit(table, version, operation)
    df, unchanged_partitions = table.split_by_keys(version, keys_df)
    return df, _make_commit(table, version, operation, unchanged_partitions)


def validate_columns(table: SnapshotTable, assignments: Mapping[str, Column]) -> None:
    if unknown_columns := set(assignments) - set(table.schema().names):
        raise SchemaMismatchError(
            f"Unknown columns: {', '.join(sorted(unknown_columns))}"
        )


def _apply_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def _begin_edit_where(
    table: SnapshotTable, operation: str, condition: Column
) -> tuple[int, DataFrame, Commit]:
    """Like ``begin_edit`` for partitions with matching rows; also return the matched row count."""
    version = table.latest_version()
    matched_count, df, unchanged_partitions = table.split(version, condition)
    return (
        matched_count,
        df,
        _make_commit(table, version, operation, unchanged_partitions),
    )


def _make_commit(
    table: SnapshotTable,
    version: int,
    operation: str,
    reused_partitions: Sequence[str] = (),
) -> Commit:
    partition_by = table.partition_columns()

    def commit(df: DataFrame, get_counts: Callable[[], Mapping[str, int]]) -> None:
        table.write(
            with_derived_columns(table, df),
            replaces=version,
            partition_by=partition_by,
            notes={"operation": operation},
            review=lambda _: get_counts(),
            keep_layout=True,
            reused=reused_partitions,
        )

    return commit
