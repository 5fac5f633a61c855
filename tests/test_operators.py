"""Test the general-purpose operators against brute-force references on data with a hot key."""

import random
from collections import defaultdict, deque
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id, when

from tarn.operators import graphs, intervals, joins, ordered, quantiles
from tarn.operators.fingerprint import compute_fingerprint
from tarn.operators.latest import first_per_key, last_per_key, top_per_key
from tarn.operators.profile import profile_columns
from tarn.session import temporary_settings
from tests.helpers import at, sort_rows, explain_plan, rows_of

pytestmark = pytest.mark.usefixtures("as_at_scale")

SKEWED_KEYS = ["hot"] * 6 + ["a", "z", None]


def series(count: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (rng.choice(SKEWED_KEYS), n, rng.choice([None, *range(-3, 9)]))
        for n in range(count)
    ]


@pytest.mark.parametrize(
    ("count", "slices", "short"),
    [(300, 4, 100), (40, 25, 0), (40, 1, 0), (300, 4, 300)],
)
def test_scan_matches_reference_for_each_series(spark, frame, count, slices, short):
    rows = series(count)
    df = frame("key string, n int, value int", *rows)
    scan = ordered.choose_scanner(df, ["key"], most_rows=short)
    assert (scan is ordered.scan) == (short < count)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(slices)}):
        scanned_df = scan(
            df,
            ["key"],
            ["n"],
            total=ordered.total("value"),
            highest_ahead=ordered.running_max("value").backwards(),
            nearest=ordered.forward_fill("value"),
            opening=ordered.first_in_series("value"),
            previous=ordered.previous_value("value"),
            following=ordered.following("value"),
            recent=ordered.trailing_values("value", 5),
        )
        actual = rows_of(scanned_df)

    expected = []
    for key, n, value in rows:
        prefix = [v for k, m, v in rows if k == key and m <= n]
        suffix = [v for k, m, v in rows if k == key and m >= n]
        non_null = [v for v in prefix if v is not None]
        suffix_max = max((v for v in suffix if v is not None), default=None)
        lag_and_lead = [None, *prefix][-2], [*suffix, None][1]
        scan_values = (
            sum(non_null),
            suffix_max,
            [None, *non_null][-1],
            prefix[0],
            *lag_and_lead,
            prefix[-5:],
        )
        expected.append((key, n, value, *scan_values))
    assert actual == sort_rows(expected)


def test_range_partition_splits_hot_key_evenly(spark):
    df = spark.range(20_000).withColumn("key", lit("hot"))
    partition_sizes = (
        ordered.range_partition(df, ["key", "id"])
        .groupBy(ordered.SLICE)
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == 4
        and max(row["count"] for row in partition_sizes) < 7_500
    )


def test_row_numbers_are_consecutive_and_preserve_order(spark):
    numbered_rows = ordered.add_row_numbers(
        spark.range(500), [desc("id")], "position"
    ).collect()
    assert [tuple(row) for row in numbered_rows] == [
        (n + 1, 499 - n) for n in range(500)
    ]


def test_split_isolates_only_longest_series_and_preserves_all_rows(frame):
    lengths = {None: 60, "short": 2} | {f"k{n}": n for n in range(10, 30)}
    rows = [(key, n % 2) for key, length in lengths.items() for n in range(length)]
    short_rows, long_rows = map(
        rows_of,
        ordered.split_by_series_length(frame("k string, n int", *rows), ["k"], 5),
    )
    # The session has four shuffle partitions, so sixteen keys are treated as long series.
    assert {key for key, _ in long_rows} == {None, *[f"k{n}" for n in range(15, 30)]}
    assert {key for key, _ in short_rows} == {
        "short",
        *[f"k{n}" for n in range(10, 15)],
    }
    assert sort_rows(short_rows + long_rows) == sort_rows(rows)


@pytest.mark.parametrize("choose", [first_per_key, last_per_key])
def test_flat_deduplication_matches_aggregate_deduplication(frame, choose):
    rows = [
        ("a", 1, 2, "x"),
        ("a", 1, None, None),
        ("a", 2, None, "y"),
        ("a", 2, 0, "z"),
    ]
    rows += [(None, None, 5, "u"), (None, 0, 0, "v"), ("b", None, None, None)]
    df = frame("key string, file int, line int, text string", *rows, *rows)
    flat_df, aggregated_df = (
        choose(df, ["key"], ["file", "line"], flat) for flat in (True, False)
    )
    assert flat_df.dtypes == aggregated_df.dtypes and rows_of(flat_df) == rows_of(
        aggregated_df
    )
    assert rows_of(choose(df.limit(0), ["key"], ["file", "line"], flat=True)) == []


def test_quantiles_match_numpy(frame):
    rows = [*series(400), ("single", 400, 5), ("no values", 401, None)]
    distribution_df = quantiles.build_distribution(
        frame("key string, n int, value int", *rows), ["key"], "value"
    )
    probabilities = [0, 0.25, 0.5, 0.95, 1]
    result_df = distribution_df.groupBy("key").agg(
        *[quantiles.quantile("value", p) for p in probabilities]
    )
    for key, *values in result_df.collect():
        non_null = [value for k, _, value in rows if k == key and value is not None]
        assert values == (
            pytest.approx(np.quantile(non_null, probabilities))
            if non_null
            else [None] * 5
        )


def test_tiles_are_balanced_with_larger_tiles_first(frame):
    cases = [
        (position, size) for size in range(1, 12) for position in range(1, size + 1)
    ]
    tiled_df = frame("position long, size long", *cases).withColumn(
        "tile", quantiles.tile(col("position"), col("size"), 4)
    )
    for position, size, tile in tiled_df.collect():
        assert position in np.array_split(np.arange(1, size + 1), 4)[tile - 1]


def test_first_last_and_top_n_per_key(frame):
    df = frame(
        "key string, n int, value string", ("a", 1, "x"), ("a", 2, None), (None, 1, "y")
    )
    assert rows_of(last_per_key(df, ["key"], ["n"])) == [(None, 1, "y"), ("a", 2, None)]
    assert rows_of(first_per_key(df, ["key"], ["n"])) == [(None, 1, "y"), ("a", 1, "x")]
    assert (
        explain_plan(top_per_key(df, ["key"], ["n"], 1)).count(") WindowGroupLimit\n")
        == 2
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(frame, how):
    fact_df = frame("key string, n int, value int", *series(200), *[("hot", 0, 0)] * 50)
    dim_df = frame(
        "key string, label int", ("hot", 1), ("a", 2), ("unused", 3), (None, 4)
    )
    joined_df = joins.lookup_join(fact_df, dim_df, ["key"], how)
    assert "_salt" in explain_plan(joined_df)
    assert rows_of(joined_df) == rows_of(fact_df.join(dim_df, "key", how))


@pytest.mark.parametrize("hot", ["hot", None])
def test_salted_lookup_balances_partitions_with_hot_and_rare_keys(spark, hot):
    key = when(col("id") % 2 == 0, lit(hot)).otherwise(col("id").cast("string"))
    fact_df = spark.range(40_000).select("id", key.alias("key"))
    joined_df = joins.lookup_join(
        fact_df, fact_df.select("key").distinct(), ["key"], "left"
    )
    partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert (
        len(partition_sizes) == 4
        and max(row["count"] for row in partition_sizes) < 12_000
    )


def test_salted_lookup_handles_mismatched_key_types_and_empty_fact_table(spark, frame):
    fact_df = spark.range(500).select("id", lit(7).cast("long").alias("key"))
    dim_df = frame("key int, label string", (7, "seven"))
    assert joins.lookup_join(fact_df, dim_df, ["key"]).count() == 500
    assert joins.lookup_join(fact_df.where("id < 0"), dim_df, ["key"]).isEmpty()


@pytest.mark.parametrize(
    "detail", ["map('n', id)", "parse_json(string(id))", "array(struct(map('n', id)))"]
)
def test_salted_lookup_balances_rows_differing_only_in_maps_or_variants(
    spark, frame, detail
):
    fact_df = spark.range(0, 4_000, 1, 1).select(
        lit(7).alias("key"), expr(detail).alias("more")
    )
    joined_df = joins.lookup_join(
        fact_df, frame("key int, label string", (7, "seven")), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 1_600


def test_lookup_broadcasts_only_dimensions_measured_below_threshold(spark):
    fact_df = spark.range(50_000).withColumn("key", col("id") % 3)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        small_join_df = joins.lookup_join(
            fact_df, fact_df.groupBy("key").count(), ["key"]
        )
        large_join_df = joins.lookup_join(
            fact_df, fact_df.groupBy("id").count(), ["id"]
        )
        assert "Broadcast" in explain_plan(
            small_join_df
        ) and "_salt" not in explain_plan(small_join_df)
        assert "_salt" in explain_plan(large_join_df)


def test_as_of_join_includes_exact_match_and_tolerance_boundary(frame):
    left_rows = [
        (1, "a", at(-1)),
        (2, "a", at()),
        (3, "a", at(60)),
        (4, "a", at(60, 1)),
    ]
    left_df = frame(
        "id int, key string, t timestamp_ntz",
        *left_rows,
        (5, None, at()),
        (6, "b", at()),
    )
    right_df = frame(
        "key string, since timestamp_ntz, v int", ("a", at(), 7), (None, at(), 8)
    )
    joined_df = joins.as_of_join(
        left_df, right_df, ["key"], "t", "since", "id", timedelta(seconds=60)
    )
    assert [v for _, v in rows_of(joined_df, "id", "v")] == [
        None,
        7,
        7,
        None,
        None,
        None,
    ]


def test_intervals_with_keys_one_microsecond_apart_do_not_overlap(frame):
    rows = [(at(0, n), n, at(0, 900), at(1, 100)) for n in range(3)]
    intervals_df = frame(
        "key timestamp_ntz, id long, opened timestamp_ntz, closed timestamp_ntz", *rows
    )
    result_df = intervals.compute_marked_overlaps(
        intervals_df, ["key"], "id", "opened", "closed", lit(True)
    )
    assert rows_of(result_df, "overlapping", "overlap_ms") == [(0, 0)] * 3


def test_range_join_finds_each_pair_once_for_intervals_of_any_length(frame):
    rng = random.Random(3)
    points = [(rng.choice("ab"), rng.randrange(-50, 400)) for _ in range(150)]
    starts = [rng.randrange(-50, 400) for _ in range(80)]
    interval_rows = [
        (rng.choice("ab"), s, s + rng.choice([-1, 0, 1, 4, 17, 10**15])) for s in starts
    ]
    joined_df = joins.range_join(
        frame("key string, at long", *points),
        frame("key string, start long, end long", *interval_rows),
        ["key"],
        *("at", "start", "end"),
    )
    assert rows_of(joined_df, "key", "at", "start", "end") == sorted(
        (key, p, s, e)
        for key, p in points
        for k, s, e in interval_rows
        if k == key and s <= p < e
    )


@pytest.mark.parametrize(("step", "slab_rows"), [(1000, 50), (250, 2**17), (137, 50)])
def test_overlaps_match_pairwise_comparison(frame, step, slab_rows):
    rng = random.Random(step)
    starts = [rng.randrange(40) * step for _ in range(120)]
    interval_rows = [
        (
            rng.choice(SKEWED_KEYS[:8]),
            n,
            s,
            s + rng.randrange(1, 14) * step,
            rng.random() < 0.4,
        )
        for n, s in enumerate(starts)
    ]
    df = frame(
        "key string, id int, start timestamp_ntz, end timestamp_ntz, marked boolean",
        *[
            (key, n, at(0, s), at(0, e), marked)
            for key, n, s, e, marked in interval_rows
        ],
    )
    marked = col("marked")
    result_df = intervals.compute_marked_overlaps(
        df, ["key"], "id", "start", "end", marked, slab_rows
    )

    expected = []
    for key, n, start, end, _ in filter(lambda interval: interval[4], interval_rows):
        overlapping = [
            o
            for o in interval_rows
            if o[0] == key and o[1] != n and o[2] < end and start < o[3]
        ]
        overlap_ms = sum(
            (min(end, o[3]) - max(start, o[2])) // 1000 for o in overlapping
        )
        expected.append(
            (n, key, len(overlapping), sum(o[4] for o in overlapping), overlap_ms)
        )
    assert rows_of(result_df) == expected


def test_longest_paths_cross_block_boundaries(frame):
    rng = random.Random(5)
    nodes = [
        (
            graph,
            n,
            rng.randrange(9),
            [rng.randrange(-3, n + 3) for _ in range(rng.randrange(4))],
        )
        for graph in "ab"
        for n in range(-2, 22)
        if n % 7
    ]
    df = frame("graph string, node long, weight long, parents array<long>", *nodes)
    longest = {}
    for graph, n, weight, parents in nodes:
        parent_paths = [
            longest[graph, p] for p in parents if (graph, p) in longest
        ] or [(0, 0)]
        longest[graph, n] = 1 + max(path[0] for path in parent_paths), weight + max(
            path[1] for path in parent_paths
        )
    actual = rows_of(
        graphs.compute_longest_paths(df, block_rows=12),
        "graph",
        "node",
        "depth",
        "length",
    )
    assert actual == sorted((*node, *path) for node, path in longest.items())


def test_nearest_sources_match_breadth_first_search(frame):
    rng = random.Random(8)
    edges = {(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(70)}
    edges = {(tail, head) for tail, head in edges if tail != head} | {
        ("x", "y"),
        ("y", "x"),
    }
    edges |= {
        (f"rung{n:03}", f"rung{n + step:03}") for n in range(200) for step in (1, 2)
    }
    edges |= {(f"rung{n + 9:03}", f"rung{n:03}") for n in range(5, 190, 20)}
    edges |= {
        (f"link{n * 7919 % 3001}", f"link{(n + 1) * 7919 % 3001}") for n in range(3000)
    }
    adjacency = defaultdict(list)
    for tail, head in edges:
        adjacency[tail].append(head)
    sources = sorted(set(adjacency) - {head for _, head in edges})
    nearest = {source: (0, source) for source in sources}
    queue = deque(sources)
    while queue:
        node = queue.popleft()
        for head in (head for head in adjacency[node] if head not in nearest):
            nearest[head] = nearest[node][0] + 1, nearest[node][1]
            queue.append(head)

    result_df = graphs.find_nearest_sources(frame("tail string, head string", *edges))
    nodes = sorted({node for edge in edges for node in edge})
    assert rows_of(result_df, "node", "hops", "source") == [
        (node, *nearest.get(node, (None, None))) for node in nodes
    ]


def test_fingerprint_ignores_row_order_and_detects_content_changes(frame):
    schema = "a string, b string, c array<string>"
    rows = [("x", None, ["p", None]), ("y", "z", [])]
    original = compute_fingerprint(frame(schema, *rows))
    assert (
        compute_fingerprint(frame(schema, *reversed(rows)).repartition(3)) == original
    )
    variants = [
        [(None, "x", ["p", None]), rows[1]],
        [("x", None, [None, "p"]), rows[1]],
        [rows[0], ("y", "z", None)],
        [*rows, rows[0], rows[0]],
    ]
    checksums = {
        compute_fingerprint(frame(schema, *variant)).checksum for variant in variants
    }
    assert len(checksums | {original.checksum}) == 5


def test_profile_orders_values_by_native_type_and_handles_empty_table(frame):
    df = frame(
        "n int, t timestamp_ntz, s string", (9, at(), None), (10, at(0, 5), None)
    )
    assert rows_of(profile_columns(df)) == [
        ("n", 2, 0, 2, "9", "10"),
        ("s", 2, 2, 0, None, None),
        ("t", 2, 0, 2, "2025-03-09 02:00:00.000000", "2025-03-09 02:00:00.000005"),
    ]
    assert rows_of(profile_columns(df.limit(0), ["n"])) == [("n", 0, 0, 0, None, None)]
