"""Repair chat logs at minimum edit cost into an optional system turn plus user-assistant exchanges.

Faults are detected with Spark window functions. Each turn is then reduced to one symbol for the
``edit_lattice`` search, which is cached per distinct sequence within a task. Long conversations are
split into segments that are searched independently for every pair of start and end states, then
combined using only their costs, so no single task collects all of a long conversation's turns.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    posexplode,
    replace,
    right,
    rtrim,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    udf,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tarn.functions.numbers import floor_div, or_zero, sum_or_zero, to_wide_decimal
from tarn.llm import edit_lattice
from tarn.llm.batches import named, text_or_empty
from tarn.llm.edit_lattice import (
    DELETE,
    END,
    INSERT,
    KEEP,
    REROLE,
    START,
    STATES,
    VOID,
    EditCosts,
)
from tarn.operators.joins import lookup_join
from tarn.operators.ordered import (
    MAX_WINDOW_ROWS,
    following,
    previous_value,
    choose_scanner,
    total,
)
from tarn.plans.workspace import materialize

SEGMENT_TURNS = 256
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_CANDIDATE_PATHS_SCHEMA = (
    "array<struct<first: int, last: int, cost: long, audit: string, roles: string>>"
)
_PATH_CACHE_SIZE = 4096


def plan_repairs(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    segment_turns: int = SEGMENT_TURNS,
    short_series: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Return each conversation's edit script, with one row per input turn and per insertion.

    Every row has ``conv_id``, an increasing ``step``, the ``edit`` (first letter of Keep, Rerole,
    Delete or Insert), its ``cost``, the resulting ``role`` (null if deleted) and the ``text`` (empty
    if inserted). Rows for input turns also have ``turn``, ``old_role``, the first matching ``fault``,
    the count of turn numbers ``skipped`` before the turn, and whether the transition from the
    previous role is ``illegal``. Cost ties go to the lexicographically smallest edit sequence.

    A turn is blank if it contains only whitespace, a duplicate if the same role and text appeared
    earlier, and truncated if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate turns are
    always deleted, including the second of two identical rows. Turns are ordered by turn number
    (nulls first), then by role and text. A null role or text is treated as empty, and null is a
    valid conversation id. Other columns are ignored, and empty input returns no rows. The text of
    ``segment_turns`` turns must fit in a single row.
    """
    lattice = edit_lattice.Lattice(costs)
    normalized = turns.select(
        named(id_col).alias("conv_id"),
        named(turn_col).cast("long").alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    scan = choose_scanner(normalized, ["conv_id"], short_series)

    def search_segments(df: DataFrame) -> DataFrame:
        segments = _split_into_segments(_with_faults(df, scan), segment_turns)
        return segments.withColumn("ways", _find_segment_paths(lattice, col("symbols")))

    # Wrap the id in a struct to make the join null-safe: structs with null fields compare equal.
    join_key = struct("conv_id").alias("key")
    long_conv_keys = materialize(
        normalized.groupBy(join_key).count().where(col("count") > segment_turns)
    )
    with_choice = search_segments(normalized).withColumn("choice", lit(0))
    if not long_conv_keys.isEmpty():
        long_conv_turns = lookup_join(
            normalized.select("*", join_key), long_conv_keys, ["key"], "semi"
        )
        choices = materialize(
            _choose_segment_paths(
                search_segments(long_conv_turns).select("*", join_key)
            )
        )
        with_choice = lookup_join(
            search_segments(normalized).select("*", join_key),
            choices,
            ["key", "segment"],
            "left",
        )
    best_paths = with_choice.withColumn("way", get("ways", or_zero("choice")))
    return best_paths.select("conv_id", inline(_edits(costs, segment_turns)))


def get_repaired_turns(edit_script: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``step``, ``role`` and ``text`` for the repaired conversations."""
    return edit_script.where(col("edit") != DELETE).select(
        "conv_id", "step", "role", "text"
    )


def summarise_repairs(edit_script: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate gaps, fault counts, ``cost``, ``audit`` and ``extra_aggs`` per conversation.

    ``gaps`` counts missing turn numbers. It is 0 if all turn numbers are null, and null on 64-bit
    overflow. ``audit`` has one letter per edit and must fit in a single row.
    """
    return edit_script.groupBy("conv_id").agg(
        sum_or_zero("skipped").try_cast("long").alias("gaps"),
        *[count_if(col("fault") == fault).alias(fault) for fault in FAULTS],
        count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        concat_in_step_order(col("edit")).alias("audit"),
        *extra_aggs,
    )


def concat_in_step_order(text: Column, separator: str = "") -> Column:
    """Return an aggregate that concatenates an edit script's non-null ``text`` values by step."""
    steps = sort_array(collect_list(struct("step", text.alias("text"))))
    return array_join(steps["text"], separator)


def _with_faults(turns: DataFrame, scan: Callable[..., DataFrame]) -> DataFrame:
    role_initial = left("role", lit(1))
    # Break ties by source partition id so heavily duplicated rows do not all sort into one slice.
    with_position = scan(
        turns.withColumn("origin", spark_partition_id()),
        ["conv_id"],
        ["turn", "role", "text", "origin"],
        place=total(lit(1)),
        before=previous_value(role_initial),
        turn_before=previous_value("turn"),
        has_next=following(lit(True)),
    )
    with_occurrence = scan(
        with_position, ["conv_id", "role", "text"], ["place"], sighting=total(lit(1))
    )
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", BLANK)
        .when(col("sighting") > 1, DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
    )
    is_illegal = coalesce(
        ~concat("before", role_initial).isin(*_VALID_ROLE_TRANSITIONS), lit(False)
    )
    role_code = when(role_initial.isin(*"sua"), role_initial).otherwise("o")
    symbol = when(fault.isNull(), role_code).when(fault == TRUNCATED, upper(role_code))
    skipped = greatest(to_wide_decimal("turn") - col("turn_before") - 1, lit(0))
    return with_occurrence.withColumns(
        {
            "fault": fault,
            "skipped": skipped,
            "illegal": is_illegal,
            "symbol": symbol.otherwise(VOID),
        }
    )


def _split_into_segments(annotated_turns: DataFrame, segment_turns: int) -> DataFrame:
    """Return one row per ``conv_id`` and ``segment``, with its ordered ``turns`` and ``symbols``."""
    turn = struct(
        "place", "turn", "role", "text", "fault", "skipped", "illegal", "symbol"
    )
    end_marker = when(bool_or(col("has_next").isNull()), END).otherwise("")
    return (
        annotated_turns.groupBy(
            "conv_id", floor_div(col("place") - 1, segment_turns).alias("segment")
        )
        .agg(sort_array(collect_list(turn)).alias("turns"), end_marker.alias("end"))
        .withColumn("symbols", concat(array_join("turns.symbol", ""), "end"))
        .drop("end")
    )


def _find_segment_paths(lattice: edit_lattice.Lattice, symbols: Column) -> Column:
    """Return a segment's minimum-cost path for each feasible state pair, sorted by ``audit``."""
    arrow_type = to_arrow_type(DataType.fromDDL(_CANDIDATE_PATHS_SCHEMA))

    def find_paths(symbols: str, is_first: bool) -> list[tuple]:
        start_states = [START] if is_first else STATES
        end_states = [START] if symbols.endswith(END) else STATES
        candidates = [
            (
                start_state,
                end_state,
                *path,
                edit_lattice.get_output_roles(symbols, path.audit, start_state),
            )
            for start_state, end_state in product(start_states, end_states)
            if (path := lattice.cheapest(symbols, start_state, end_state))
        ]
        return sorted(candidates, key=lambda candidate: candidate[3])

    @arrow_udf(_CANDIDATE_PATHS_SCHEMA)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        cached_find_paths = lru_cache(_PATH_CACHE_SIZE)(find_paths)
        for sequences, is_first_flags in batches:
            yield pa.array(
                list(
                    map(
                        cached_find_paths,
                        sequences.to_pylist(),
                        is_first_flags.to_pylist(),
                    )
                ),
                arrow_type,
            )

    return search(symbols, col("segment") == 0)


def _choose_segment_paths(segment_paths: DataFrame) -> DataFrame:
    """Return each segment's best path index as ``choice``, collecting at most 16 costs per segment."""
    choose_paths_udf = udf(
        lambda segments: edit_lattice.choose_min_cost_paths(segments),
        "array<int>",
        useArrow=False,
    )
    costs = transform("ways", lambda path: path.dropFields("audit", "roles")).alias(
        "costs"
    )
    return (
        segment_paths.groupBy("key")
        .agg(sort_array(collect_list(struct("segment", costs)))["costs"].alias("costs"))
        .select("key", posexplode(choose_paths_udf("costs")).alias("segment", "choice"))
    )


def _edits(costs: EditCosts, segment_turns: int) -> Column:
    """Build a segment's edit script rows. At most two insertions precede each turn or the end."""
    audit = col("way.audit")
    roles = col("way.roles")

    def build_edit_row(edit: Column, index: Column) -> Column:
        turn_idx = length(replace(left(audit, index), lit(INSERT)))
        turn = when(edit != INSERT, get("turns", turn_idx))
        assigned_role = when(substr(roles, index + 1, lit(1)) == "u", "user").otherwise(
            "assistant"
        )
        truncation_cost = when(turn["fault"] == TRUNCATED, costs.truncated).otherwise(0)
        cost = (
            when(edit == KEEP, truncation_cost)
            .when(edit == REROLE, truncation_cost + costs.rerole)
            .when(edit == DELETE, costs.delete)
            .otherwise(costs.insert)
        )
        return struct(
            (col("segment") * 3 * (segment_turns + 1) + index).alias("step"),
            edit.alias("edit"),
            cost.cast("long").alias("cost"),
            when(edit == KEEP, turn["role"])
            .when(edit != DELETE, assigned_role)
            .alias("role"),
            coalesce(turn["text"], lit("")).alias("text"),
            turn["turn"].alias("turn"),
            turn["role"].alias("old_role"),
            turn["fault"].alias("fault"),
            turn["skipped"].alias("skipped"),
            turn["illegal"].alias("illegal"),
        )

    return transform(split(audit, ""), build_edit_row)
