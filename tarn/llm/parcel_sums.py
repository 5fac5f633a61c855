"""Sum weights by string key when shuffling one row per key would be too expensive.

Each task serializes its keys into compressed payloads, one per target bucket. It writes to at
most ``fan_out`` buckets, so payloads stay large regardless of the bucket count. With more buckets
than that, keys are shuffled in several hops, as in a de Bruijn network: each hop shifts one digit
of the key's hash into the bucket ID and partially aggregates equal keys.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tarn.llm import arrays
from tarn.plans.sizing import get_shuffle_partitions

BUCKET_BYTES, FAN_OUT = 2**25, 2048

WeightedKeys = tuple[pa.Array, np.ndarray]

_SENDER_BYTES, _SMALLEST_BUCKET = 2**22, 2**16
_PAYLOAD_SCHEMA = "bucket long, keys binary, weights binary"


class Network(NamedTuple):
    """A shuffle topology of ``fan ** hops`` buckets, each writing to ``fan`` in the next hop."""

    fan: int
    hops: int

    @classmethod
    def spanning(cls, num_buckets: int, fan_out: int) -> "Network":
        hops = 1
        while fan_out**hops < num_buckets:
            hops += 1
        return cls(math.ceil(num_buckets ** (1 / hops)), hops)

    def next_buckets(self, origin: int, hashes: np.ndarray, hop: int) -> np.ndarray:
        digits = arrays.mix64(hashes + np.uint64(hop)) % np.uint64(self.fan)
        return origin * self.fan % self.fan**self.hops + digits.astype(np.int64)


def sum_by_key(
    df: DataFrame,
    to_weighted_keys: Callable[[pa.Table], WeightedKeys],
    key_bytes: int,
    min_total: int = 1,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``key`` and ``total`` for each key whose weights sum to at least ``min_total``.

    ``to_weighted_keys`` maps a batch of rows to keys, which must not contain newlines, and positive
    weights. It should emit each key once per batch to avoid hot keys. ``key_bytes`` is an upper
    bound on the total size of its output.
    """
    if fan_out < 2:
        raise ValueError("A task has to write to at least two buckets")
    parallelism = min(
        get_shuffle_partitions(df.sparkSession), key_bytes // _SMALLEST_BUCKET
    )
    network = Network.spanning(
        max(-(-key_bytes // bucket_bytes), parallelism, 1), fan_out
    )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            yield from _serialize_payloads(
                *to_weighted_keys(table), network, table["_origin"][0].as_py(), 0
            ).to_batches()

    def reduce_bucket(bucket_payloads: pa.Table) -> pa.Table:
        keys, totals = _merge_payloads(bucket_payloads)
        return pa.table({"key": keys, "total": totals}).filter(totals >= min_total)

    payloads = df.withColumn("_origin", spark_partition_id()).mapInArrow(
        serialize_partition, _PAYLOAD_SCHEMA
    )
    for hop in range(1, network.hops):
        payloads = _relayed(payloads, network, hop)
    return payloads.groupBy("bucket").applyInArrow(
        reduce_bucket, "key string, total long"
    )


def sum_dictionary_weights(keys: pa.DictionaryArray, weights: np.ndarray) -> np.ndarray:
    """Return the total weight of each dictionary entry."""
    totals = np.zeros(len(keys.dictionary), np.int64)
    np.add.at(totals, keys.indices.to_numpy(), weights)
    return totals


def _relayed(payloads: DataFrame, network: Network, hop: int) -> DataFrame:
    def merge_and_rebucket(bucket_payloads: pa.Table) -> pa.Table:
        return _serialize_payloads(
            *_merge_payloads(bucket_payloads),
            network,
            bucket_payloads["bucket"][0].as_py(),
            hop,
        )

    return payloads.groupBy("bucket").applyInArrow(merge_and_rebucket, _PAYLOAD_SCHEMA)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _SENDER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_payloads(
    keys: pa.Array, weights: np.ndarray, network: Network, origin: int, hop: int
) -> pa.Table:
    data, offsets = arrays.flatten_bytes(keys)
    hashes = arrays.WordSpans(data, offsets[:-1], offsets[1:], offsets).hashes()
    target_buckets = network.next_buckets(origin, hashes, hop)
    order = np.argsort(target_buckets)
    buckets, bounds = arrays.run_length_encode(target_buckets[order])
    lines, line_offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(keys.take(order), "", "\n")
    )
    weights = weights[order].astype(np.min_scalar_type(weights.max(initial=0)))
    compress = zstandard.ZstdCompressor(level=1).compress
    spans = list(pairwise(bounds.tolist()))
    return pa.table(
        {
            "bucket": buckets,
            "keys": pa.array(
                [
                    compress(lines[line_offsets[start] : line_offsets[end]])
                    for start, end in spans
                ],
                pa.binary(),
            ),
            "weights": pa.array(
                [compress(weights[start:end]) for start, end in spans], pa.binary()
            ),
        }
    )


def _merge_payloads(payloads: pa.Table) -> WeightedKeys:
    decompress = zstandard.ZstdDecompressor().decompress
    key_blobs = [decompress(compressed) for compressed in payloads["keys"].to_pylist()]
    weights = [
        np.frombuffer(
            weight_blob, f"u{len(weight_blob) // key_blob.count(b'\n')}"
        ).astype(np.int64)
        for key_blob, weight_blob in zip(
            key_blobs, map(decompress, payloads["weights"].to_pylist())
        )
    ]
    keys = pc.split_pattern(
        pa.array([key_blob[:-1] for key_blob in key_blobs], pa.binary()), b"\n"
    ).flatten()
    encoded_keys = keys.dictionary_encode()
    return encoded_keys.dictionary.view(pa.string()), sum_dictionary_weights(
        encoded_keys, np.concatenate(weights)
    )
