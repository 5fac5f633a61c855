"""Queries that run the text operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tarn.llm import bpe, packing, pii, quality
from tarn.llm.collocations import mine_collocations
from tarn.llm.embedding_dedup import link_embeddings
from tarn.llm.jaccard import cluster_near_duplicates
from tarn.llm.main_text import extract_main_text
from tarn.llm.substring_dedup import remove_repeated_words
from tarn.llm.suffix_dedup import remove_repeated_bytes
from tarn.llm.tables import read_corpus_table
from tarn.llm.token_counts import count_tokens
from tarn.llm.top_k import search_top_k
from tarn.llm.vocabulary import TokenizerFile
from tarn.plans.workspace import new_scratch_path

_RANKS = "byte_bpe_multi_50k.tiktoken"
_PACKING_TOKENIZER = "byte_bpe_50k.json"
_END_OF_DOCUMENT = 2
_COUNTING_TOKENIZER = "word_bpe_49k.json"
_TOKEN_LIMIT = 2048
_QUERY_EVERY = 50


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    extracted = extract_main_text(pages, keep=["page_id", "url"])
    return extracted.withColumn("n_chars", length("text").cast("long"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect plain or obfuscated e-mail and IP addresses, card and phone numbers per document."""
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_plain_spans(kind: str) -> Column:
        return _array_length(
            F.filter(plain_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii.detect_pii(_read_document_texts(spark, sf_dir), keep=["doc_id"]).select(
        "doc_id",
        *map(count_plain_spans, pii.PII_KINDS),
        sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        (_array_length(col("spans")) - _array_length(plain_spans)).alias("n_disguised"),
    )


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9 and its resulting cluster."""
    return link_embeddings(read_corpus_table(spark, sf_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's BPE token ids and of the decoded bytes."""
    return bpe.round_trip(
        _read_document_texts(spark, sf_dir), _RANKS, keep=["doc_id"]
    ).select(
        "doc_id",
        _array_length(col("ids")).alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word-trigram Jaccard similarity, with threshold 0.9."""
    return cluster_near_duplicates(
        _read_document_texts(spark, sf_dir), shingle_words=3, threshold=0.9
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learnt rules."""
    docs = _read_document_texts(spark, sf_dir)
    rules = quality.learn_quality_rules(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.apply_quality_rules(docs, rules, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document, and summarise per document."""
    return remove_repeated_bytes(
        _read_document_texts(spark, sf_dir), keep=["doc_id"]
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length().alias("n_removed"),
        _array_length(col("spans")).alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a packed sequence of at most 1,024 tokens."""
    return build_packing_manifest(_read_document_texts(spark, sf_dir))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word sequences found in an earlier document, and summarise per document."""
    return remove_repeated_words(
        _read_document_texts(spark, sf_dir), keep=["doc_id"]
    ).select(
        "doc_id",
        "n_words",
        _total_span_length().alias("n_removed"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, starting from an empty cache."""
    tokenizer = TokenizerFile.read(_COUNTING_TOKENIZER, by_word=True)
    counts = count_tokens(
        _read_document_texts(spark, sf_dir),
        tokenizer,
        new_scratch_path(spark, "token_counts"),
    )
    over_limit = (col("n_tokens") > _TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring two- or three-word collocations per language."""
    collocations = mine_collocations(read_corpus_table(spark, sf_dir, "documents"))
    return collocations.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "lang_words": "n"}
    )


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 50th vector, return the five other vectors with the highest inner product."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return search_top_k(vectors.where(col("vec_id") % _QUERY_EVERY == 0), vectors)


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each chunk's slot. A checksum replaces the token ids to avoid shuffling them."""
    return packing.assign_slots(_pieces(docs).drop("ids"))


def build_packed_chunks(docs: DataFrame) -> DataFrame:
    """Return the manifest columns plus each chunk's ``ids``, as ``assemble_sequences`` requires."""
    return packing.assign_slots(_pieces(docs))


def _pieces(docs: DataFrame) -> DataFrame:
    tokenizer = TokenizerFile.read(_PACKING_TOKENIZER, by_word=True)
    chunks = packing.chunk_documents(
        docs.select("doc_id", "text"), tokenizer, _END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def _read_document_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")


def _array_length(values: Column) -> Column:
    return size(values).cast("long")


def _total_span_length() -> Column:
    zero = lit(0).cast("long")
    return aggregate("spans", zero, lambda acc, span: acc + span["end"] - span["start"])
