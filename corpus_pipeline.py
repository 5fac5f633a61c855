"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first, so low-quality documents are neither searched for duplicates nor
chosen to represent a duplicate group. Near-duplicate documents are dropped before repeated
passages are removed, which would otherwise lower their similarity. PII is redacted on the final
text, just before tokenization, and passage removal never splits a PII span.

Each stage consumes the output of the previous one, and all but the last return documents. Extra
columns are dropped, nulls in ``lang`` and ``source`` pass through, and long texts are never
truncated. Duplicate rows are processed once per occurrence until the second stage drops them.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tarn.llm import jaccard, pii, quality, suffix_dedup
from tarn.llm.queries import build_packed_chunks
from tarn.llm.tables import read_corpus_table
from tarn.plans.workspace import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
_METADATA_COLUMNS = ["doc_id", "lang", "source"]


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the fixed and label-derived quality rules. Drops null texts."""
    docs = docs.select(DOCUMENT_COLUMNS)
    rules = quality.learn_quality_rules(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return (
        quality.apply_quality_rules(docs, rules).where("kept").select(DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Rows with a null text or id are kept."""
    return jaccard.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS)).select(
        DOCUMENT_COLUMNS
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, dropping documents this leaves blank.

    A PII span that overlaps a removed passage is removed entirely, since the remaining fragment
    could not be redacted. Null texts become empty strings.
    """
    deduped_df = suffix_dedup.remove_repeated_bytes(
        docs, whole_characters=True, keep=_METADATA_COLUMNS, indivisible=pii.byte_spans
    )
    text = col("remaining").cast("string")
    return _with_text(deduped_df.where((size("spans") == 0) | text.rlike(r"\S")), text)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All documents are kept; null texts become empty strings."""
    return _with_text(pii.redact(docs, keep=_METADATA_COLUMNS), col("redacted"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids, sequence and offset.

    A null or empty text yields a single-token chunk.
    """
    return build_packed_chunks(docs)


STAGES = [
    ("quality_rules", drop_junk),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    return docs.withColumns(
        {"text": text, "n_chars": length(text).cast("long")}
    ).select(DOCUMENT_COLUMNS)
