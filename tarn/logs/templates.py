"""Infer log templates from message text alone.

Among messages with the same token count, a template's constant tokens appear at the same
positions in all its variants, while each variable value appears in only a few. A token is
therefore treated as constant if its frequency at that position is comparable to that of most
other tokens in the message. Frequencies are computed over distinct messages, so a single
heavily repeated message is not mistaken for a template.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    left,
    lit,
    md5,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from tarn.logs.records import LINE_KEYS, parse_headers
from tarn.operators.joins import lookup_join
from tarn.plans.workspace import checkpoint

WILDCARD = "<*>"
_SLOT_KEYS = ["length", "position", "word"]
# A constant token occurs in more than this fraction of its template's variants.
_CONSTANT_WORD_RATIO = 0.5
# Minimum number of unmatched messages that must share a token to be grouped by it.
_MIN_VARIANTS = 5


def learn_templates(messages: DataFrame) -> DataFrame:
    """Add a ``template`` column to a DataFrame with distinct ``message`` values."""
    words = array_remove(split("message", r"\s+"), "")
    tokenized = checkpoint(messages.withColumns({"id": md5("message"), "words": words}))

    # Most messages consist mainly of constant tokens, so the median count is that of a constant.
    masked = checkpoint(_mask_rare_words(tokenized, _median))
    # Messages that are mostly variables stay unmasked; retry them using their most frequent token.
    is_unmatched = col("shape") == col("words")
    remasked = _mask_rare_words(masked.where(is_unmatched), _max_frequent_count)
    masked = masked.where(~is_unmatched).unionByName(remasked)
    masked = checkpoint(
        masked.withColumn("shape_id", md5(to_json("shape"))).drop("shape")
    )

    assignments = lookup_join(
        masked.select("id", "shape_id"), _render_templates(masked), ["shape_id"]
    )
    return tokenized.join(assignments, "id", "left").select(
        *messages.columns, coalesce("template", lit("")).alias("template")
    )


def build_template_report(
    lines: DataFrame,
    rare_share: float = 0.001,
    new_within: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return one row of summary statistics per log message template.

    A template is rare if it accounts for at most ``rare_share`` of all records or has only one
    record. It is new if it first appeared within ``new_within`` of the latest record.
    """
    messages = (
        parse_headers(lines)
        .select(*LINE_KEYS, "logged_at", "level", "message")
        .distinct()
        .groupBy("message")
        .agg(
            count("*").alias("records"),
            count_if(col("level").isin("ERROR", "FATAL")).alias("error_records"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )
    templates = checkpoint(
        learn_templates(messages)
        .groupBy("template")
        .agg(
            F.sum("records").alias("records"),
            F.sum("error_records").alias("error_records"),
            count("*").alias("variants"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min("message").alias("example"),
        )
    )
    totals_df = templates.agg(
        struct(F.sum("records").alias("n"), F.max("last_at").alias("end"))
    )
    totals = totals_df.scalar()
    return templates.select(
        left(sha2("template", 256), lit(16)).alias("template_id"),
        "*",
        (col("records") <= greatest(totals["n"] * rare_share, lit(1.0))).alias(
            "is_rare"
        ),
        (totals["end"] - col("first_at") <= lit(new_within)).alias("is_new"),
    )


def _median(counts: Column) -> Column:
    return get(sort_array(counts), (size(counts) / 2).cast("int"))


def _max_frequent_count(counts: Column) -> Column:
    return when(array_max(counts) >= _MIN_VARIANTS, array_max(counts)).otherwise(0)


def _mask_rare_words(
    tokenized: DataFrame, baseline_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return ``id``, ``words`` and ``shape``, which nulls tokens far below the baseline count."""
    tokens = tokenized.select(
        "id",
        size("words").alias("length"),
        posexplode("words").alias("position", "word"),
    )
    token_counts = lookup_join(tokens, tokens.groupBy(*_SLOT_KEYS).count(), _SLOT_KEYS)
    sorted_tokens = sort_array(collect_list(struct("position", "word", "count")))
    messages = token_counts.groupBy("id").agg(
        sorted_tokens.alias("slots"),
        (baseline_fn(collect_list("count")) * _CONSTANT_WORD_RATIO).alias("limit"),
    )
    shape = transform(
        "slots", lambda token: when(token["count"] > col("limit"), token["word"])
    )
    return messages.select("id", col("slots.word").alias("words"), shape.alias("shape"))


def _render_templates(masked: DataFrame) -> DataFrame:
    """Build the template string for each shape, with wildcards where its messages differ."""
    word = when(F.min("word") == F.max("word"), F.min("word")).otherwise(WILDCARD)
    sorted_tokens = sort_array(collect_list(struct("position", "word")))
    return (
        masked.select("shape_id", posexplode("words").alias("position", "word"))
        .groupBy("shape_id", "position")
        .agg(word.alias("word"))
        .groupBy("shape_id")
        .agg(array_join(sorted_tokens["word"], " ").alias("template"))
    )
