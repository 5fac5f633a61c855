"""Classic MapReduce text jobs: inverted index and word count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from tarn.plans.sizing import measure_size_bytes, spread, choose_num_partitions

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_TEXT_BYTES_PER_TASK = 8 * 1024 * 1024


def inverted_index(documents_df: DataFrame) -> DataFrame:
    """Count the occurrences of each lowercased alphanumeric token in each document.

    Words are counted within each row, so a task holds only one row's tokens at a time.
    Rows with the same ``doc_id`` form one document, and only their counts are shuffled and
    summed. Checking for duplicate IDs triggers a Spark job when this function is called.
    """
    texts_df = documents_df.select("doc_id", "text")
    id_counts_df = texts_df.groupBy(col("doc_id").alias("shared_id")).count()
    duplicate_ids_df = id_counts_df.where(col("count") > 1).select("shared_id")
    if duplicate_ids_df.isEmpty():
        return _count_words_per_row(spread(texts_df))
    join_condition = col("doc_id").eqNullSafe(col("shared_id"))
    single_row_df, multi_row_df = (
        texts_df.join(duplicate_ids_df, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    num_partitions = max(
        choose_num_partitions(multi_row_df),
        measure_size_bytes(multi_row_df) // _TEXT_BYTES_PER_TASK,
    )
    merged_counts_df = (
        _count_words_per_row(multi_row_df)
        .repartition(num_partitions, "word", "doc_id")
        .groupBy("word", "doc_id")
        .agg(F.sum("count").alias("count"))
    )
    return _count_words_per_row(single_row_df).unionByName(merged_counts_df)


def word_counts(index_df: DataFrame) -> DataFrame:
    """Return each word's total count, document frequency and the document where it occurs most.

    Ties go to the lowest ``doc_id``, nulls first. ``min`` over a struct requires a sort-based
    aggregation, so documents with the same count for a word are first pre-aggregated into one
    row, which needs no sort.
    """
    histogram_df = index_df.groupBy("word", "count").agg(
        count("*").alias("documents"),
        when(count("doc_id") == count("*"), F.min("doc_id")).alias("doc_id"),
    )
    top_doc = F.min(struct((-col("count")).alias("rarity"), "doc_id"))
    return histogram_df.groupBy("word").agg(
        F.sum(col("count") * col("documents")).alias("occurrences"),
        F.sum("documents").alias("doc_count"),
        top_doc["doc_id"].alias("top_doc_id"),
    )


def _count_words_per_row(texts_df: DataFrame) -> DataFrame:
    """Count the words in each row by sorting and run-length encoding them."""

    def get_run_end(word: Column, index: Column) -> Column:
        return when(~word.eqNullSafe(get("words", index + 1)), index + 1)

    def encode_run(end: Column, run_index: Column) -> Column:
        length = end - coalesce(get("ends", run_index - 1), lit(0))
        return struct(
            get("words", end - 1).alias("word"), length.cast("long").alias("count")
        )

    words = transform(regexp_extract_all("text", lit(_WORD_PATTERN), 0), lower)
    return (
        texts_df.select("doc_id", sort_array(words).alias("words"))
        .withColumn("ends", array_compact(transform("words", get_run_end)))
        .select("doc_id", inline(transform("ends", encode_run)))
        .select("word", "doc_id", "count")
    )
