"""Test quality metrics against a reference implementation and learned rules on held-out labels."""

import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from tarn.llm.decision_lists import Condition, Rule, learn_rules
from tarn.llm.quality import apply_quality_rules, learn_quality_rules
from tarn.llm.tables import read_corpus_table
from tests.helpers import rows_of
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose, split_words

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_quality_metrics_match_reference(frame):
    repeated_text = f"{prose(1, 9)} | {prose(1, 9)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \n \na\na \r\n\x1c\n\x1c",
        prose(1, 9),
        prose(1, 19),
        prose(1, 20),
    ]
    texts += [
        f"{repeated_text} <{prose(2, extra_words)}>" for extra_words in (40, 41, 42)
    ]
    result_df = apply_quality_rules(
        frame(DOCS_SCHEMA, *enumerate(texts)).coalesce(1), []
    )
    expected = [
        (doc_id, *reference_quality_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert rows_of(result_df, "doc_id", *BASE_METRIC_COLUMNS, "kept") == [
        (*row, not row[-1]) for row in expected
    ]


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (
        features["c"] > 0.9
    )
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    rules = learn_rules(
        {name: values[:4000] for name, values in features.items()}, noisy_labels[:4000]
    )
    rule_matches = [
        np.all([c.on(features) for c in rule.conditions], axis=0) for rule in rules
    ]
    assert (np.any(rule_matches, axis=0) == true_labels)[4000:].mean() > 0.98
    assert sum(len(rule.conditions) for rule in rules) <= 12


def test_rejected_by_reports_first_matching_rule(frame):
    uppercase_rule = Rule((Condition("capital_share", True, 0.5),), 1, 1.0)
    symbol_rule = Rule((Condition("symbols_per_word", True, 0.5),), 1, 1.0)
    text = prose(0, 30)
    texts = [text, text.replace(" ", "# "), text.replace(" ", "# ").upper()]
    result_df = apply_quality_rules(
        frame(DOCS_SCHEMA, *enumerate(texts)), [uppercase_rule, symbol_rule]
    )
    assert rows_of(result_df, "doc_id", "kept", "rejected_by") == [
        (0, True, None),
        (1, False, "symbols_per_word > 0.5"),
        (2, False, "capital_share > 0.5"),
    ]


def test_uninformative_labels_produce_no_rules(frame):
    rows = [(doc_id, prose(0, 30) + " #" * doc_id) for doc_id in range(6)]
    docs_df = frame(DOCS_SCHEMA, *rows, (None, prose(1, 30)))
    labels = [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (3, 0),
        (3, 1),
        (4, 1),
        (4, 0),
        (99, 0),
    ]
    assert (
        learn_quality_rules(docs_df, frame("doc_id long, quality int", *labels)) == []
    )
    assert learn_quality_rules(docs_df, frame("doc_id long, quality int")) == []


def test_held_out_accuracy(spark, data_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 0
    rules = learn_quality_rules(docs_df, labels_df.where(~is_held_out))
    result_df = apply_quality_rules(docs_df, rules).join(
        labels_df.where(is_held_out), "doc_id"
    )
    confusion_matrix = Counter(
        rows_of(result_df.where(~col("base_failed")), "quality", "kept")
    )
    assert (
        confusion_matrix[0, False]
        >= 0.9 * (confusion_matrix[0, False] + confusion_matrix[0, True])
        > 0
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
