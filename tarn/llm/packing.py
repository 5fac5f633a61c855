"""Pack documents into training sequences with best-fit bin packing over a length histogram.

Best-fit decreasing treats chunks of equal length as interchangeable, so it can assign them in
bulk. The plan is built from at most ``capacity`` counts, regardless of corpus size, and maps the
ranks within each length to sequences. Each chunk then looks up its slot by rank.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tarn.llm.arrays import (
    to_binary_array,
    expand_counts,
    to_list_array,
    lengths_to_offsets,
)
from tarn.llm.batches import map_texts, named, columns_except
from tarn.llm.vocabulary import CACHE_BATCH_BYTES, TokenizerFile
from tarn.plans.sizing import get_shuffle_partitions
from tarn.plans.workspace import materialize

SEQUENCE_CAPACITY = 1024
_CHUNK_COLUMNS = ["piece", "start", "length", "ids"]
_CHUNKS_SCHEMA = (
    "_pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
)


class SlotRange(NamedTuple):
    """Slots for ``pieces`` consecutive ranks of one length, ``per_sequence`` in each sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per chunk with ``keep``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is tokenized and terminated with ``end_id``, so a null or empty one yields a chunk
    of length 1. A document longer than ``capacity`` is split into a first chunk holding the
    remainder, followed by full chunks. ``ids`` are encoded as little-endian uint32.

    Empty input returns no rows. Texts are never truncated, so a task needs memory for tens of
    times the size of a text.
    """
    get_encoder = tokenizer.encoder(docs.sparkSession)

    def chunk_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = get_encoder()(texts)
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id
        ).astype("<u4")
        chunk_counts = token_counts // capacity + 1
        doc_indices, chunk_indices = expand_counts(chunk_counts)
        ends = (token_counts % capacity + 1)[doc_indices] + chunk_indices * capacity
        lengths = np.minimum(ends, capacity)
        packed_ids = to_binary_array(
            ids.view(np.uint8), 4 * lengths_to_offsets(lengths)
        )
        chunks = pa.StructArray.from_arrays(
            [chunk_indices, ends - lengths, lengths, packed_ids], _CHUNK_COLUMNS
        )
        return [to_list_array(chunks, lengths_to_offsets(chunk_counts))]

    passthrough_cols = columns_except(keep, [*_CHUNK_COLUMNS, "_pieces"])
    chunked = map_texts(
        docs, text_col, chunk_batch, _CHUNKS_SCHEMA, passthrough_cols, CACHE_BATCH_BYTES
    )
    return chunked.select(*map(named, passthrough_cols), inline("_pieces"))


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan a best-fit decreasing packing for ``histogram[length]`` chunks of each length.

    Sequences with the same free space are tracked as ranges of consecutive IDs. Each length
    splits at most one range into three, so there are at most ``3 * capacity`` ranges.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be between 1 and {capacity}")
    ranges_by_free_space: dict[int, list[range]] = defaultdict(list)
    free_spaces: list[int] = []
    plan: list[SlotRange] = []

    def add_free_range(free_space: int, sequence_ids: range) -> None:
        if free_space and sequence_ids:
            if not ranges_by_free_space[free_space]:
                insort(free_spaces, free_space)
            ranges_by_free_space[free_space].append(sequence_ids)

    # Empty sequences have the most free space, so they are used only when no other one fits.
    add_free_range(capacity, range(sum(histogram.values())))
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space = free_spaces[bisect_left(free_spaces, length)]
            sequence_ids = ranges_by_free_space[free_space].pop()
            if not ranges_by_free_space[free_space]:
                free_spaces.remove(free_space)
            per_sequence = min(free_space // length, count - rank)
            num_used = min(len(sequence_ids), (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    num_used * per_sequence,
                    sequence_ids.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            add_free_range(free_space, sequence_ids[num_used:])
            add_free_range(free_space - per_sequence * length, sequence_ids[:num_used])
            rank += num_used * per_sequence
    return plan


def assign_slots(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks that have a ``length`` of 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Duplicate rows each get a slot, and
    chunks of equal length are assigned in the order of a hash of their columns.
    """
    spark = chunks.sparkSession
    passthrough_cols = columns_except(chunks.columns, ["sequence_id", "offset"])
    row = struct(*map(named, passthrough_cols))
    # Lengths are skewed toward full chunks, so salt them into groups that one task can sort.
    row_hash = xxhash64(to_json(row))
    salt = pmod(
        xxhash64(row_hash, spark_partition_id()), lit(get_shuffle_partitions(spark))
    )
    salted = materialize(
        chunks.select(
            "length", salt.alias("lane"), row_hash.alias("ticket"), row.alias("row")
        )
    )
    group_sizes = materialize(
        salted.groupBy("length", "lane").agg(F.count("*").alias("size"))
    )
    histogram = (
        group_sizes.groupBy("length").agg(F.sum("size")).limit(capacity + 1).collect()
    )
    plan = spark.createDataFrame(
        plan_slots(dict(histogram), capacity),
        ", ".join(f"{name} long" for name in SlotRange._fields),
    )
    group_offset = F.sum("size").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("size")
    rank_in_group = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("ticket")) - 1
    )
    ranked = (
        salted.withColumn("in_lane", rank_in_group)
        .join(
            group_sizes.select("length", "lane", group_offset.alias("before")),
            ["length", "lane"],
        )
        .withColumn("rank", col("before") + col("in_lane"))
    )
    slot_index = col("rank") - col("first_rank")
    # The plan is safe to broadcast because its size depends only on the capacity.
    assigned = ranked.join(broadcast(plan), "length").where(
        slot_index.between(0, col("pieces") - 1)
    )
    sequence_id = col("first_sequence") + call_function(
        "div", slot_index, col("per_sequence")
    )
    offset = col("first_offset") + slot_index % col("per_sequence") * col("length")
    return assigned.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and the start ``offsets`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select("sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets"))
    )
