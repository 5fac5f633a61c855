"""Learn decision lists (ordered rules such as "a > x and b <= y") by sequential covering.

Each rule is grown on two thirds of the remaining examples, adding one threshold at a time by FOIL
information gain, and pruned on the held-out third. The examples it covers are then removed.
Learning stops when the next rule falls below the minimum precision or support.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tarn.functions.columns import all_of

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    is_above: bool
    threshold: float

    def on[T: (Column, np.ndarray)](self, features: Mapping[str, T]) -> T:
        values = features[self.feature]
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with its support (number of examples covered) and precision."""

    conditions: tuple[Condition, ...]
    support: int
    precision: float

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE`` expression that returns the text of the first matching rule, or null."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(
            all_of(c.on(features) for c in rule.conditions), str(rule)
        )
    return case_expr


def learn_rules(
    examples: Examples,
    is_target: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn rules that identify the target class. Returns no rules if there is only one class.

    The examples must already be shuffled. Ties in information gain go to the threshold with the
    widest margin between examples, since it is the least likely to reflect sampling noise.
    """
    rules: list[Rule] = []
    remaining = np.arange(len(is_target))
    while is_target[remaining].any() and not is_target[remaining].all():
        sorted_by_class = remaining[
            np.argsort(is_target[remaining], kind="stable")[::-1]
        ]
        unpruned = _grow_rule(
            examples, is_target, np.delete(sorted_by_class, np.s_[2::3])
        )
        conditions = _prune_rule(unpruned, examples, is_target, sorted_by_class[2::3])
        covered = _filter_covered_rows(conditions, examples, remaining)
        precision = float(is_target[covered].mean()) if conditions else 0.0
        if len(covered) < min_support or precision < min_precision:
            break
        rules.append(Rule(conditions, len(covered), precision))
        remaining = np.setdiff1d(remaining, covered)
    return rules


def _filter_covered_rows(
    conditions: tuple[Condition, ...], examples: Examples, rows: np.ndarray
) -> np.ndarray:
    for condition in conditions:
        rows = rows[condition.on(examples)[rows]]
    return rows


def _grow_rule(
    examples: Examples, is_target: np.ndarray, rows: np.ndarray
) -> tuple[Condition, ...]:
    conditions: tuple[Condition, ...] = ()
    while not is_target[rows].all():
        candidates = [
            candidate
            for feature, values in examples.items()
            for candidate in _find_best_splits(feature, values[rows], is_target[rows])
        ]
        if not candidates:
            break
        conditions += (max(candidates, key=lambda candidate: candidate[0])[1],)
        rows = _filter_covered_rows(conditions[-1:], examples, rows)
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return the best threshold, with its gain and margin, for each direction with positive gain."""
    sort_order = np.argsort(values)
    values = values[sort_order]
    cum_positives = np.cumsum(is_target[sort_order])
    split_idx = np.flatnonzero(np.diff(values) > 0)
    counts_by_direction = {
        False: (cum_positives[split_idx], split_idx + 1),
        True: (
            cum_positives[-1] - cum_positives[split_idx],
            len(values) - split_idx - 1,
        ),
    }
    candidates = []
    for is_above, (positives, support) in counts_by_direction.items():
        gains = positives * np.log2(
            np.maximum(positives, 1) / support / is_target.mean()
        )
        if len(split_idx) and gains.max() > 1e-9:
            low, high = values[split_idx[gains.argmax()] + np.arange(2)].tolist()
            margin = (high - low) / (abs(high) + abs(low))
            condition = Condition(feature, is_above, _round_midpoint(low, high))
            candidates.append(((round(gains.max(), 6), margin), condition))
    return candidates


def _round_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint with the fewest significant digits, to keep rules readable."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4), low
    )


def _prune_rule(
    conditions: tuple[Condition, ...],
    examples: Examples,
    is_target: np.ndarray,
    rows: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest prefix of ``conditions`` that scores best on the held-out rows."""

    def score_prefix(length: int) -> float:
        covered_labels = is_target[
            _filter_covered_rows(conditions[:length], examples, rows)
        ]
        return (
            (2 * covered_labels.sum() - len(covered_labels)) / len(covered_labels)
            if len(covered_labels)
            else 0.0
        )

    if not conditions or not is_target[rows].any():
        return conditions
    return conditions[: max(range(1, len(conditions) + 1), key=score_prefix)]
