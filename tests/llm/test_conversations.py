"""Tests for conversation repair against a brute-force edit search. All chat turns are synthetic."""

import random
import re
from functools import cache
from itertools import pairwise, product

import pytest

from tarn.llm.conversations import plan_repairs, get_repaired_turns, summarise_repairs
from tarn.llm.edit_lattice import END, EditCosts, Lattice
from tests.helpers import sort_rows, rows_of

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\x0b\x0c\r"


def find_min_cost_repair(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Return the minimum cost, audit string and repaired turns for ``(role, text, fault)`` tuples."""

    @cache
    def repair_suffix(position: int, role_prefix: str) -> tuple:
        candidates = [(10**9, "", ())]
        if (
            not re.fullmatch("s?(ua)*u?", role_prefix)
            or len(role_prefix) > 2 * len(turns) + 2
        ):
            return candidates[0]

        def add_candidate(cost: int, edit: str, consumed: int, *emitted: tuple) -> None:
            emitted_roles = "".join(role[:1] or "?" for role, _ in emitted)
            suffix = repair_suffix(position + consumed, role_prefix + emitted_roles)
            candidates.append((cost + suffix[0], edit + suffix[1], emitted + suffix[2]))

        for new_role in ("user", "assistant"):
            add_candidate(costs.insert, "I", 0, (new_role, ""))
        if position == len(turns):
            return (
                (0, "", ())
                if re.fullmatch("(s?(ua)+)?", role_prefix)
                else min(candidates)
            )
        role, text, fault = turns[position]
        add_candidate(costs.delete, "D", 1)
        if fault in (None, "truncated"):
            penalty = costs.truncated * (fault == "truncated")
            add_candidate(penalty, "K", 1, (role, text))
            for new_role in ("user", "assistant"):
                add_candidate(costs.rerole + penalty, "R", 1, (new_role, text))
        return min(candidates)

    return repair_suffix(0, "")


def brute_force_repair(rows: list[tuple]) -> tuple[tuple, tuple]:
    """Return the summary and repaired turns for one conversation's ``(turn, role, text)`` rows."""
    rows = sort_rows((turn, role or "", text or "") for turn, role, text in rows)
    turns = []
    for _, role, text in rows:
        last_char = text.rstrip(WHITESPACE)[-1:]
        is_duplicate = any((role, text) == turn[:2] for turn in turns)
        fault = (
            "duplicate" if is_duplicate else None if last_char in ".!?" else "truncated"
        )
        turns.append((role, text, fault if last_char else "blank"))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        sum(t[2] == name for t in turns) for name in ("blank", "duplicate", "truncated")
    ]
    invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, repaired = find_min_cost_repair(turns)
    return (gaps, *fault_counts, invalid_transitions, cost, audit), repaired


def conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "admin", "", None]
    endings = [".", ".", "!", "? \n", "", ". x", ". "]

    def make_turn(length: int) -> tuple:
        text = f"line {rng.randrange(2 * length)}{rng.choice(endings)}"
        turn_number = rng.choice([None, *range(-2, 2 * length)])
        return (
            turn_number,
            rng.choice(roles),
            rng.choice([text] * 12 + [None, "", " \t\x0b"]),
        )

    lengths = {
        **{conv_id: 1 + conv_id % 9 for conv_id in range(120)},
        None: 11,
        500: 60,
    }
    turns_by_id = {
        conv_id: [make_turn(length) for _ in range(length)]
        for conv_id, length in lengths.items()
    }
    return {
        **turns_by_id,
        501: [(3, "user", "Again.")] * 7,
        502: [(0, "user", "long " * 400_000)],
    }


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=0, delete=1, insert=1, truncated=2)]
)
def test_lattice_search_matches_brute_force_on_all_short_sequences(costs):
    lattice = Lattice(costs)
    faults = {"-": "blank", "U": "truncated", "A": "truncated"}
    for symbols in (
        p for length in range(5) for p in product("suaoUA-", repeat=length)
    ):
        turns = [(symbol.lower(), "", faults.get(symbol)) for symbol in symbols]
        assert (
            lattice.cheapest("".join(symbols) + END)
            == find_min_cost_repair(turns, costs)[:2]
        )


@pytest.mark.parametrize(
    "segment_turns, short_series", [(256, 2**16), (4, 2**16), (1, 5)]
)
def test_repairs_match_brute_force(frame, as_at_scale, segment_turns, short_series):
    turns_by_id = conversations()
    turns = frame(
        TURNS_SCHEMA,
        *[(conv_id, *row) for conv_id, rows in turns_by_id.items() for row in rows],
    )
    edit_script = plan_repairs(
        turns, segment_turns=segment_turns, short_series=short_series
    )
    expected = {
        conv_id: brute_force_repair(rows) for conv_id, rows in turns_by_id.items()
    }
    summaries = sort_rows(
        (conv_id, *summary) for conv_id, (summary, _) in expected.items()
    )
    assert rows_of(summarise_repairs(edit_script)) == summaries
    assert [
        (conv_id, role, text)
        for conv_id, _, role, text in rows_of(get_repaired_turns(edit_script))
    ] == [
        (conv_id, *turn) for conv_id, *_ in summaries for turn in expected[conv_id][1]
    ]


def test_edit_script_matches_hand_computed_example(frame):
    rows = [(0, "system", "Be kind."), (2, "assistant", "Hi."), (3, "user", " ")]
    rows += [(4, "user", "Ok?"), (5, "user", "Sure")]
    edit_script = plan_repairs(frame(TURNS_SCHEMA, *[(1, *row) for row in rows]))
    assert [
        row[1:] for row in rows_of(edit_script, "step", "edit", "cost", "role", "fault")
    ] == [
        ("K", 0, "system", None),
        ("I", 2, "user", None),
        ("K", 0, "assistant", None),
        ("D", 3, None, "blank"),
        ("K", 0, "user", None),
        ("R", 3, "assistant", "truncated"),
    ]
    assert rows_of(summarise_repairs(edit_script)) == [(1, 1, 1, 0, 1, 3, 8, "KIKDKR")]


def test_gap_count_is_null_on_64_bit_overflow(frame):
    turns = frame(
        TURNS_SCHEMA, (1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")
    )
    assert rows_of(summarise_repairs(plan_repairs(turns)), "gaps", "audit") == [
        (None, "KK")
    ]
