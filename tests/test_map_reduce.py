"""Test user-defined mappers, reducers and mergeable aggregates against pure-Python references."""

import random
import tracemalloc
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal
from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
import pytest

from tarn.usercode import examples
from tarn.usercode.bars import turnover_bars
from tarn.usercode.functions import aggregate_mergeable
from tarn.usercode.mapreduce import MapReduceJob, map_reduce
from tests.helpers import at, sort_rows, rows_of

TRADES_SCHEMA = "market string, traded_at timestamp_ntz, price decimal(18,8), quantity decimal(18,8)"


@pytest.mark.parametrize("combiner, buffer_rows", [(None, 1000), (add, 1000), (add, 3)])
def test_posting_lists_match_reference_index(frame, as_at_scale, combiner, buffer_rows):
    def mapper(page, text):
        return (
            ((word,), (page,), 1)
            for word in (text.split() if text is not None else [None])
        )

    def reducer(word, postings):
        counts = defaultdict(int)
        for (page,), count in postings:
            counts[page] += count
        yield (str(list(counts.items())),)

    rng = random.Random(0)
    pages = [
        (n, " ".join(rng.choices("aaabcé", k=n % 7))) for n in rng.sample(range(60), 60)
    ]
    pages += [(None, "a"), (7, None), pages[0]]
    job = MapReduceJob(
        mapper, reducer, "word string", "postings string", "page int", combiner
    )
    index = defaultdict(list)
    for page in sort_rows(pages):
        for word, sort_key, count in mapper(*page):
            index[word].append((sort_key, count))
    expected = sort_rows(
        (*word, *row)
        for word, postings in index.items()
        for row in reducer(word, postings)
    )
    assert (
        rows_of(map_reduce(frame("page int, text string", *pages), job, buffer_rows))
        == expected
    )


@pytest.mark.parametrize("combiner", [None, add])
def test_key_equality_follows_sql_grouping_semantics(frame, as_at_scale, combiner):
    def mapper(x):
        yield (x, (x, 1.0)), (), 1

    def reducer(key, counts):
        yield (sum(count for _, count in counts),)

    values = [float("nan")] * 4 + [0.0, -0.0, 0.0] + [None] * 2 + [1.0]
    job = MapReduceJob(
        mapper, reducer, "x double, xs array<float>", "n long", combiner=combiner
    )
    counts_df = map_reduce(frame("x double", *zip(values)), job)
    assert rows_of(counts_df, "n") == [(1,), (2,), (3,), (4,)]


def test_reducer_streams_hot_key_in_sorted_order(spark):
    def reducer(key, values):
        tracemalloc.start()
        in_order_count = sum(
            sort_key == (position,) for position, (sort_key, _) in enumerate(values)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        yield in_order_count, peak_bytes

    def mapper(row_id):
        yield (0,), (row_id * 7 % 120_000,), bytes(500)

    job = MapReduceJob(
        mapper, reducer, "key int", "in_place long, peak long", "place long"
    )
    ((_, in_order_count, peak_bytes),) = rows_of(map_reduce(spark.range(120_000), job))
    assert in_order_count == 120_000 and peak_bytes < 120_000 * 500 / 3


@pytest.mark.parametrize(
    "job", [turnover_bars(), replace(turnover_bars(), combiner=None)]
)
def test_bars_close_at_exact_turnover_threshold_without_carryover(frame, job):
    trades = [
        (0, "999.99999999", 1),
        (1, "0.00000001", 1),
        (2, 600, 2),
        (2, 1, 1),
        (3, 999, 1),
    ]
    trades += [(86_400, "9999999999.99999999", "9999999999.99999999")] * 150
    rows = [
        ("X", at(time), Decimal(price), Decimal(quantity))
        for time, price, quantity in trades
    ]
    bars_df = map_reduce(frame(TRADES_SCHEMA, *rows), job)
    assert rows_of(
        bars_df, "first_at", "last_at", "bar_no", "trades", "volume", "closed"
    ) == [
        (at(0), at(1), 1, 2, 2, True),
        (at(2), at(2), 2, 2, 3, True),
        (at(3), at(3), 3, 1, 1, False),
        (at(86_400), at(86_400), 1, 150, Decimal("1499999999999.9999985"), True),
    ]


@pytest.mark.parametrize("parts", [1, 2, 7, 200])
def test_weighted_stddev_is_partition_invariant_and_numerically_stable(parts):
    rng = np.random.default_rng(parts)
    aggregate = examples.weighted_spread()
    values = 1e8 + rng.normal(size=200)
    weights = 10 ** rng.uniform(-3, 9, size=200)
    partitions = np.array_split(range(200), parts)
    states = [
        aggregate.partial(values[indices], weights[indices]) for indices in partitions
    ]
    random.Random(parts).shuffle(states)
    exact_pairs = [
        (Fraction(value), Fraction(weight)) for value, weight in zip(values, weights)
    ]
    total_weight = sum(weight for _, weight in exact_pairs)
    mean = sum(value * weight for value, weight in exact_pairs) / total_weight
    variance = (
        sum(weight * (value - mean) ** 2 for value, weight in exact_pairs)
        / total_weight
    )
    expected = 200, float(total_weight), float(mean), float(variance) ** 0.5
    assert aggregate.finish(reduce(aggregate.merge, states)) == pytest.approx(
        expected, rel=1e-7
    )


def test_constant_values_have_exactly_zero_stddev(frame, as_at_scale):
    rows = [(key, 1 / 3, 0.1 * n * n) for key in (None, "a") for n in range(1, 200)]
    df = frame("key string, x double, w double", *rows)
    aggregate = examples.weighted_spread()
    stats_df = aggregate_mergeable(df, ["key"], ["x", "w"], aggregate, "of", 7)
    actual = rows_of(stats_df, "key", "of.rows", "of.mean", "of.deviation")
    assert actual == [(None, 199, 1 / 3, 0.0), ("a", 199, 1 / 3, 0.0)]


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp"])
def test_timestamp_group_keys_keep_microsecond_precision(frame, kind):
    rows = [(at(0, n % 3), float(n % 3), 1.0) for n in range(12)]
    df = frame(f"key {kind}, x double, w double", *rows).coalesce(1)
    means_df = aggregate_mergeable(
        df, ["key"], ["x", "w"], examples.weighted_mean(), "mean"
    )
    assert rows_of(means_df, "mean") == [(0.0,), (1.0,), (2.0,)]


def test_aggregate_accepts_any_input_column_name(frame):
    df = frame("state int, label double, group double", (1, 1.0, 1.0), (1, 5.0, 3.0))
    input_cols = ["label", "group"]
    means_df = aggregate_mergeable(
        df, ["state"], input_cols, examples.weighted_mean(), "mean"
    )
    assert rows_of(means_df) == [(1, 4.0)]
