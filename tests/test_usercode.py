"""Tests for user-defined functions, aggregates and external commands."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tarn.usercode import examples, functions, notebooks, programs, words
from tests.helpers import explain_plan, rows_of


@pytest.mark.parametrize(
    ("size", "text"),
    [
        (None, None),
        (-1, None),
        (1023, "1023 B"),
        (1048575, "1023.9 KiB"),
        (2**50, "1024.0 TiB"),
    ],
)
def test_readable_size_formats_byte_counts(size, text):
    assert examples.readable_size(size) == text


def test_scalar_udf_is_callable_from_dataframe_api_and_sql(spark, frame):
    increment_udf = functions.register_scalar_udf(
        spark, "following", lambda n: n and n + 1, "long"
    )
    df = frame("n long", (2**60,), (None,))
    assert rows_of(df.select(increment_udf("n"))) == [(None,), (2**60 + 1,)]
    assert rows_of(df.selectExpr("following(n)")) == [(None,), (2**60 + 1,)]


def test_weighted_aggregate_never_receives_entire_large_group(spark, as_at_scale):
    def weighted_p90(values, weights):
        assert len(values) < 4_000
        cumulative_weights = np.cumsum(weights)
        return values[np.argmax(cumulative_weights >= 0.9 * cumulative_weights[-1])]

    df = spark.range(1, 10_001).select(lit(None).cast("string").alias("key"), "id")
    result_df = functions.aggregate_weighted(
        df, ["key"], "id", "id", weighted_p90, "decile"
    )
    assert rows_of(result_df) == [(None, 10_000, 9_487)]


@pytest.mark.parametrize("block_values", [2, 2**18])
def test_aggregates_are_independent_of_block_size(frame, block_values):
    rows = [
        ("a", value, weight) for value, weight in zip([9, 1, 5, 3, 7], [4, 1, 2, 1, 2])
    ]
    df = frame("key string, value long, weight long", *rows, (None, 2, 1), (None, 4, 3))
    means_df = functions.aggregate_mergeable(
        df, ["key"], ["value", "weight"], examples.weighted_mean(), "m", block_values
    )
    medians_df = functions.aggregate_weighted(
        df, ["key"], "value", "weight", examples.weighted_median, "m", block_values
    )
    assert rows_of(means_df) == [(None, 3.5), ("a", 6.4)]
    assert rows_of(medians_df) == [(None, 2, 4), ("a", 5, 7)]


@pytest.mark.parametrize(
    "pick",
    [lambda v, w: np.average(v, weights=w), lambda v, w: v[np.argmax(w)]],
    ids=["mean", "mode"],
)
def test_weighted_aggregate_rejects_non_order_statistics(frame, pick):
    df = frame("key int, value long, weight long", (1, 1, 2), (1, 2, 2), (1, 9, 3))
    with pytest.raises(Exception, match="not an order statistic"):
        functions.aggregate_weighted(
            df, ["key"], "value", "weight", pick, "m"
        ).collect()


def test_cogroup_function_receives_both_groups_for_each_key(frame):
    def count_group_rows(left_pdf, right_pdf):
        return pd.DataFrame({"left": [len(left_pdf)], "right": [len(right_pdf)]})

    left_df = frame("key int", (1,), (1,), (2,))
    right_df = frame("key int", (1,), (3,))
    result_df = notebooks.apply_to_cogroups(
        left_df, right_df, ["key"], count_group_rows, "left long, right long"
    )
    assert rows_of(result_df) == [(0, 1), (1, 0), (2, 1)]


def test_piped_command_preserves_nulls_and_fails_job_on_nonzero_exit(frame):
    df = frame("n int, text string", (1, "é\t\\N"), (None, None), (3, ""))
    piped_df = programs.pipe_through_command(df, "cat", "n int, text string")
    assert rows_of(piped_df) == [(None, None), (1, "é  N"), (3, "")]
    with pytest.raises(Exception, match="status 3"):
        programs.pipe_through_command(df, "cat; exit 3", "n int, text string").collect()


def test_tokenizes_unicode_alphanumeric_sequences(frame):
    rows = [(1, "Été_été 市場² ΟΔΟΣ"), (2, "été,ÉTÉ"), (3, None)]
    documents_df = frame("doc_id long, text string", *rows)
    assert rows_of(words.word_counts(words.inverted_index(documents_df))) == [
        ("été", 4, 2, 1),
        ("οδος", 1, 1, 1),
        ("市場²", 1, 1, 1),
    ]


def get_buffering_and_shuffle_nodes(df) -> list[str]:
    """Return the plan's aggregate, sort, window and exchange nodes, from leaf to root."""
    return re.findall(
        r"^\(\d+\) (\w*Aggregate|Sort|Window|Exchange)\b", explain_plan(df), re.M
    )


def test_inverted_index_does_not_shuffle_or_aggregate_words(frame, as_at_scale):
    rows = [(1, "b a B c b"), (2, "a"), (3, ""), (4, "?!"), (5, None)]
    index_df = words.inverted_index(frame("doc_id long, text string", *rows))
    assert get_buffering_and_shuffle_nodes(index_df) == []
    assert rows_of(index_df) == [("a", 1, 1), ("a", 2, 1), ("b", 1, 3), ("c", 1, 1)]


def test_word_counts_hash_aggregates_before_sorting(frame, as_at_scale):
    postings = [
        ("a", 9, 2),
        ("a", 7, 2),
        ("a", 1, 1),
        ("a", 2, 1),
        ("b", 3, 1),
        ("b", 8, 5),
    ]
    counts_df = words.word_counts(
        frame("word string, doc_id long, count long", *postings)
    )
    assert get_buffering_and_shuffle_nodes(counts_df)[:3] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert rows_of(counts_df) == [("a", 6, 4, 7), ("b", 6, 2, 8)]


def test_rows_with_same_doc_id_are_indexed_as_one_document(frame, as_at_scale):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, None),
        (2, "a a a c c"),
        (None, "c"),
        (None, "C d"),
    ]
    index_df = words.inverted_index(frame("doc_id long, text string", *rows))
    assert rows_of(index_df) == [
        ("a", 1, 2),
        ("a", 2, 3),
        ("b", 1, 2),
        ("c", None, 2),
        ("c", 2, 2),
        ("d", None, 1),
    ]
    assert rows_of(words.word_counts(index_df)) == [
        ("a", 5, 2, 2),
        ("b", 2, 1, 1),
        ("c", 4, 2, None),
        ("d", 1, 1, None),
    ]
