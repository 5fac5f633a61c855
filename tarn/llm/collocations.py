"""Mine collocations using prefix-free parsing (Boucher et al.).

Text is split into chunks wherever a window of words hashes to a *trigger*. Adjacent chunks overlap
by that window, which is one word shorter than the maximum phrase length, so every phrase is fully
contained in the chunk where it starts. Boundaries are content-defined: a repeated passage always
produces the same chunks, which the dictionary deduplicates. Phrases are then counted over the
distinct chunks, weighted by chunk frequency, and a phrase starting in an overlap is attributed to
the later chunk. All counts are exact.

ASCII letters are lowercased. Text is split into *clauses* on ``.,;:!?`` and line breaks, and into
words on spaces and tabs. Phrases never cross a clause boundary.
"""

from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    url_decode,
    when,
)

from tarn.functions.numbers import to_wide_decimal
from tarn.llm import arrays
from tarn.llm.batches import get_column_array, map_texts, named, text_or_empty
from tarn.llm.parcel_sums import (
    BUCKET_BYTES,
    FAN_OUT,
    WeightedKeys,
    sum_by_key,
    sum_dictionary_weights,
)
from tarn.operators.joins import lookup_join
from tarn.operators.ordered import scan, total
from tarn.plans.workspace import materialize

MOST_WORDS = 3
LEAST_COUNT = 10
NESTED_PERCENT = 50
TOP = 2000
TRIGGER_INTERVAL = 16
UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000

_IS_DELIMITER_BYTE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_CHUNKS_SCHEMA = "chunks array<struct<chunk: string, overlap: int>>"
_PHRASE_KEY = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    most_words: int = MOST_WORDS,
    least_count: int = LEAST_COUNT,
    nested_percent: int = NESTED_PERCENT,
    top: int | None = TOP,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``top`` collocations per language (all if None); see ``rank_collocations``.

    A null language is treated as ``und``, null or blank text has no words, and duplicate rows are
    each counted. Other columns are ignored. Input with no frequent phrases, including empty input,
    returns no rows. Each text is processed in full, regardless of length, and needs task memory of
    several tens of times its size.
    """
    counts = count_phrases(docs, most_words, least_count, lang_col, text_col)
    return rank_collocations(materialize(counts), nested_percent, top)


def build_chunk_dictionary(
    docs: DataFrame,
    window: int = MOST_WORDS - 1,
    trigger_every: int = TRIGGER_INTERVAL,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Return each distinct (``lang``, ``chunk``, ``overlap``) with its ``frequency`` in the parse.

    ``overlap`` is the number of trailing words shared with the next chunk: ``window``, or 0 at the
    end of a clause. On average, one in every ``trigger_every`` windows is a trigger.
    """
    lang = when(named(lang_col).isNull(), UNKNOWN_LANGUAGE).otherwise(
        text_or_empty(lang_col)
    )
    texts = docs.select(lang.alias("lang"), named(text_col).alias("text"))
    parsed = map_texts(
        texts,
        "text",
        partial(_split_into_chunks, window, trigger_every),
        _CHUNKS_SCHEMA,
        ["lang"],
    )
    return (
        parsed.select("lang", inline("chunks"))
        .groupBy("lang", "chunk", "overlap")
        .agg(count("*").alias("frequency"))
    )


def count_phrases(
    docs: DataFrame,
    most_words: int = MOST_WORDS,
    least_count: int = LEAST_COUNT,
    lang_col: str = "lang",
    text_col: str = "text",
    trigger_every: int = TRIGGER_INTERVAL,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases occurring at least ``least_count`` times.

    Overlapping occurrences are counted. The empty phrase matches at every word, so its count is the
    language's total word count.
    """
    if most_words < 2:
        raise ValueError("A collocation has at least two words")
    text_bytes = docs.agg(F.sum(octet_length(text_or_empty(text_col)))).first()[0] or 0
    totals = sum_by_key(
        build_chunk_dictionary(docs, most_words - 1, trigger_every, lang_col, text_col),
        partial(_count_chunk_phrases, most_words),
        text_bytes * most_words * (most_words + 1) // 2,
        least_count,
        bucket_bytes,
        fan_out,
    )
    key_parts = split("key", " ", 2)
    return totals.select(
        url_decode(key_parts[0]).alias("lang"),
        coalesce(get(key_parts, 1), lit("")).alias("phrase"),
        col("total").alias("count"),
    )


def rank_collocations(
    counts: DataFrame, nested_percent: int = NESTED_PERCENT, top: int | None = TOP
) -> DataFrame:
    """Score and rank the multi-word phrases in a materialized result of ``count_phrases``.

    Each two-way split scores ``SCORE_SCALE * count**2 // (left_count * right_count)``, computed
    exactly. A phrase's ``score`` is that of its lowest-scoring split, the leftmost on ties. A phrase
    is dropped if a longer phrase containing it has at least ``nested_percent`` percent of its count.
    ``rank`` orders by score and count descending, then by the phrase's bytes. ``lang_words`` is the
    language's total word count.
    """
    candidates = counts.where(col("phrase").contains(" "))
    candidates = candidates.withColumn("words", split("phrase", " "))
    subphrases = candidates.select(
        "lang", explode(_subphrases()).alias("phrase"), "count"
    )
    max_parent_counts = subphrases.groupBy(*_PHRASE_KEY).agg(
        F.max("count").alias("longer")
    )
    is_nested = (
        to_wide_decimal("longer") * 100 >= to_wide_decimal("count") * nested_percent
    )
    non_nested = candidates.join(max_parent_counts, _PHRASE_KEY, "left").where(
        col("longer").isNull() | ~is_nested
    )

    sort_order = [desc("score"), desc("count"), "phrase"]
    ranked = scan(
        _find_weakest_splits(non_nested, counts),
        ["lang"],
        sort_order,
        rank=total(lit(1)),
    )
    word_totals = counts.where(col("phrase") == "").select(
        "lang", col("count").alias("lang_words")
    )
    top_ranked = ranked if top is None else ranked.where(col("rank") <= top)
    return lookup_join(top_ranked, word_totals, ["lang"]).select(
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "lang_words",
        "score",
    )


def _split_into_chunks(
    window: int, trigger_every: int, texts: pa.Array
) -> list[pa.Array]:
    data, offsets = arrays.flatten_bytes(texts)
    data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)
    delimiter_idx = np.flatnonzero(_IS_DELIMITER_BYTE[data])
    data[delimiter_idx] = ord(" ")
    words = arrays.split_words(data, offsets)
    is_clause_start = np.zeros(len(words.starts) + 1, bool)
    is_clause_start[words.offsets] = is_clause_start[
        np.searchsorted(words.starts, delimiter_idx)
    ] = True

    _, window_starts = arrays.window_starts(np.flatnonzero(is_clause_start), window)
    hashes = arrays.rolling_hashes(words.hashes(), window)[window_starts]
    is_boundary = is_clause_start.copy()
    is_boundary[window_starts[hashes % np.uint64(trigger_every) == 0]] = True
    boundaries = np.flatnonzero(is_boundary)
    overlaps = np.where(is_clause_start[boundaries[1:]], 0, window)
    lengths = np.diff(boundaries) + overlaps
    chunk_words = words.as_array().take(arrays.concat_ranges(boundaries[:-1], lengths))
    chunks = pc.binary_join(
        arrays.to_list_array(chunk_words, arrays.lengths_to_offsets(lengths)), b" "
    )
    chunk_structs = pa.StructArray.from_arrays(
        [chunks.view(pa.string()), overlaps], ["chunk", "overlap"]
    )
    return [
        arrays.to_list_array(chunk_structs, np.searchsorted(boundaries, words.offsets))
    ]


def _count_chunk_phrases(most_words: int, chunks: pa.Table) -> WeightedKeys:
    """Return the distinct language-prefixed phrases in a batch of chunks and their weighted counts.

    Each phrase is dictionary-encoded as a (prefix id, last word id) pair, so strings are only built
    for distinct phrases.
    """
    word_lists = pc.split_pattern(get_column_array(chunks, "chunk"), " ")
    words = word_lists.flatten().dictionary_encode()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    chunk_idx, pos_in_chunk = arrays.expand_counts(
        np.diff(offsets) - chunks["overlap"].to_numpy()
    )
    word_idx = offsets[chunk_idx] + pos_in_chunk
    frequencies = chunks["frequency"].to_numpy()

    phrases = get_column_array(chunks, "lang").dictionary_encode().take(chunk_idx)
    keys = [pa.array([quote(lang, safe="") for lang in phrases.dictionary.to_pylist()])]
    counts = [sum_dictionary_weights(phrases, frequencies[chunk_idx])]
    for _ in range(most_words):
        in_bounds = word_idx < offsets[chunk_idx + 1]
        chunk_idx = chunk_idx[in_bounds]
        word_idx = word_idx[in_bounds]
        prefix_ids = phrases.indices.to_numpy()[in_bounds].astype(np.int64)
        phrases = pa.array(
            prefix_ids << 32 | words.indices.to_numpy()[word_idx]
        ).dictionary_encode()
        packed_ids = phrases.dictionary.to_numpy()
        prefixes = keys[-1].take(packed_ids >> 32)
        last_words = words.dictionary.take(packed_ids & 0xFFFFFFFF)
        keys.append(pc.binary_join_element_wise(prefixes, last_words, " "))
        counts.append(sum_dictionary_weights(phrases, frequencies[chunk_idx]))
        word_idx = word_idx + 1
    return pa.concat_arrays(keys), np.concatenate(counts)


def _join_word_range(start: Column, end: Column) -> Column:
    return array_join(F.slice("words", start + 1, end - start), " ")


def _subphrases() -> Column:
    """Return all multi-word subphrases of the ``words`` column, excluding the full phrase."""
    num_words = size("words")

    def subphrases_starting_at(start: Column) -> Column:
        ends = F.filter(
            sequence(start + 2, num_words), lambda end: end - start < num_words
        )
        return transform(ends, lambda end: _join_word_range(start, end))

    return flatten(transform(sequence(lit(0), num_words - 2), subphrases_starting_at))


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the lowest-scoring two-way split of each candidate phrase.

    Each part occurs at least as often as the full phrase, so it is always present in ``counts``.
    """
    split_pos = col("cut")
    num_words = size("words")
    sides = array(
        _join_word_range(lit(0), split_pos), _join_word_range(split_pos, num_words)
    )
    parts = materialize(
        candidates.withColumn("cut", explode(sequence(lit(1), num_words - 1))).select(
            *_PHRASE_KEY, "count", "cut", posexplode(sides).alias("side", "part")
        )
    )

    def get_part_count(side: int) -> Column:
        return F.max(when(col("side") == side, col("part_count")))

    score = call_function(
        "div",
        to_wide_decimal("count") * to_wide_decimal("count") * SCORE_SCALE,
        to_wide_decimal("left_count") * to_wide_decimal("right_count"),
    )
    return (
        lookup_join(parts, counts.toDF("lang", "part", "part_count"), ["lang", "part"])
        .groupBy(*_PHRASE_KEY, "count", "cut")
        .agg(
            get_part_count(0).alias("left_count"),
            get_part_count(1).alias("right_count"),
        )
        .groupBy(*_PHRASE_KEY, "count")
        .agg(
            F.min(
                struct(score.alias("score"), "cut", "left_count", "right_count")
            ).alias("cut")
        )
        .select(*_PHRASE_KEY, "count", "cut.left_count", "cut.right_count", "cut.score")
    )
