"""Filter low-quality documents with two fixed rules and a decision list learnt from labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, xxhash64

from tarn.llm.batches import named
from tarn.llm.decision_lists import Rule, first_matching_rule, learn_rules
from tarn.llm.text_statistics import with_statistics

MAX_EXAMPLES = 50_000
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30

# Ratio features available to the rules, as (numerator column, denominator column).
_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> list[Rule]:
    """Learn rules that reject documents like those labelled 0 and keep those labelled 1.

    At most ``max_examples`` labelled documents are sampled, by a hash of the id. Null ids and
    labels, ids with conflicting labels, and documents that already fail the fixed rules are
    excluded from training. Returns no rules unless both classes are present.
    """
    key = named(id_col).alias("key")
    label = named(label_col).cast("int")
    sampled_labels = (
        labels.groupBy(key)
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where(col("key").isNotNull() & (col("label") == col("other")))
        .orderBy(xxhash64("key"), "key")
        .limit(max_examples)
    )
    labelled_docs = docs.select(key, named(text_col).alias("text")).join(
        broadcast(sampled_labels), "key"
    )
    examples = (
        with_statistics(labelled_docs, keep=["key", "label"])
        .where(~_fails_base_rules())
        .select(
            "key",
            "label",
            *[column.alias(name) for name, column in _build_feature_columns().items()],
        )
        .orderBy(xxhash64("key"), "key", *_FEATURES)
        .limit(max_examples)
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in _FEATURES}
    return learn_rules(features, examples["label"].to_numpy() == 0)


def apply_quality_rules(
    docs: DataFrame,
    rules: list[Rule],
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) with text statistics and filter results.

    ``base_failed`` is true if the text is too short or too repetitive, which includes null and
    empty text. ``rejected_by`` is the first learnt rule that matches. ``kept`` is true if neither
    applies.

    Empty input returns no rows. Each text is loaded in full regardless of length, and needs tens
    of times its size in task memory.
    """
    rejected_by = first_matching_rule(rules, _build_feature_columns())
    return with_statistics(docs, text_col, keep).withColumns(
        {
            "base_failed": _fails_base_rules(),
            "kept": ~_fails_base_rules() & rejected_by.isNull(),
            "rejected_by": rejected_by,
        }
    )


def _fails_base_rules() -> Column:
    word_count = col("n_words")
    return (word_count < LEAST_WORDS) | (
        100 * col("n_repeat_words") > MOST_REPEATED_PERCENT * word_count
    )


def _build_feature_columns() -> dict[str, Column]:
    return {
        name: col(numerator) / greatest(col(denominator), lit(1))
        for name, (numerator, denominator) in _FEATURES.items()
    }
