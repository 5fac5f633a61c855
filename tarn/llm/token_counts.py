"""Cached token counting, so that each tokenizer encodes the same content only once.

The cache is an append-only Parquet directory of ``(tokenizer, content, n_tokens)``, where the
first two are SHA-256 digests. Concurrent or retried runs may append the same content twice;
the duplicate entries are identical, so either can be used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    octet_length,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)

from tarn.llm.batches import map_column, named, columns_except, text_or_empty
from tarn.llm.vocabulary import CACHE_BATCH_BYTES, TokenizerFile
from tarn.plans.sizing import choose_num_partitions
from tarn.plans.workspace import materialize
from tarn.sources.storage import HadoopStorage

_CACHE_SCHEMA = "content binary, n_tokens long"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return all columns except the text, plus ``n_bytes``, ``n_tokens`` and ``was_cached``.

    Cache misses are computed and written eagerly. A null text is treated as empty.
    Ids may be null or duplicated; they only determine which copy of a text is encoded.

    Empty input returns no rows. Each text is read in full regardless of length, and needs a few
    tens of times its size in task memory.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer={tokenizer.digest()}"
    text = _normalise_text(text_or_empty(text_col), tokenizer)
    keys = [_digest(text).alias("content"), xxhash64(named(id_col)).alias("holder")]
    passthrough_cols = columns_except(
        docs.columns, [text_col, "n_bytes", "n_tokens", "was_cached"]
    )
    doc_metadata = materialize(
        docs.select(
            *keys,
            octet_length(text_or_empty(text_col)).cast("long").alias("n_bytes"),
            *[
                named(name).alias(f"carried_{i}")
                for i, name in enumerate(passthrough_cols)
            ],
        )
    )
    cache_misses = materialize(
        doc_metadata.groupBy("content")
        .agg(F.min("holder").alias("holder"))
        .join(_read_cache(spark, cache_path), "content", "anti")
    )
    if not cache_misses.isEmpty():
        # Include the id hash (holder) in the join key to avoid skew from heavily duplicated texts.
        uncached_texts = (
            docs.select(*keys, text.alias("text"))
            .join(cache_misses, ["content", "holder"], "semi")
            .repartition(choose_num_partitions(docs), "content", "holder")
            .dropDuplicates(["content", "holder"])
        )
        _compute_token_counts(uncached_texts, tokenizer).write.mode("append").parquet(
            cache_path
        )
    counts = materialize(
        _read_cache(spark, cache_path)
        .join(doc_metadata.select("content").distinct(), "content", "semi")
        .groupBy("content")
        .agg(F.min("n_tokens").alias("n_tokens"))
        .join(cache_misses, "content", "left")
        .select("content", "n_tokens", col("holder").isNull().alias("was_cached"))
    )
    return doc_metadata.join(counts, "content", "left").select(
        *[col(f"carried_{i}").alias(name) for i, name in enumerate(passthrough_cols)],
        "n_bytes",
        "n_tokens",
        "was_cached",
    )


def _normalise_text(text: Column, tokenizer: TokenizerFile) -> Column:
    """Collapse whitespace if the tokenizer would, so that equivalent texts share a cache key."""
    if tokenizer.squeezes_white_space():
        return regexp_replace(text, r"[\t-\r ]{2,}|[\t-\r]", " ")
    return text


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    HadoopStorage(spark).make_folder(cache_path)
    return spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    get_encoder = tokenizer.encoder(texts.sparkSession)
    return map_column(
        texts,
        col("text"),
        lambda batch: [get_encoder()(batch).value_lengths()],
        "n_tokens long",
        ["content"],
        CACHE_BATCH_BYTES,
    )
