"""Partition documents into size-bounded blocks that exchange arrays through Spark's shuffle.

A corpus has about as many windows as words or bytes, so shuffling one row per window would cost
many times the size of the text. Instead, each block sends one message to each other block, with
its windows packed into array columns, and ``tarn.llm.mail`` delivers the messages in a bounded
number of rows. Blocks are hash-partitioned and sorted before use, so a retried task sends the
same messages and a response can identify a window by position alone. Duplicate rows (same ID
and text) that are numerous enough to fill a block are salted across all blocks to avoid skew.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tarn.llm.arrays import to_list_array, lengths_to_offsets, run_length_encode
from tarn.llm.batches import get_column_array, named, text_or_empty
from tarn.llm.mail import BUNDLE_SCHEMA, FAN_OUT, Carrier, Mail
from tarn.llm.parcel_sums import Network
from tarn.plans.sizing import get_shuffle_partitions
from tarn.plans.workspace import materialize

BLOCK_BYTES = 2**22

_ROW_BYTES, _SMALLEST_BLOCK = 64, 2**16
_HALF_BITS = np.uint64(32)


class BlockedCorpus:
    """A corpus hash-partitioned into blocks.

    Callbacks receive each block as a table of ``id``, binary ``text`` and the passthrough columns.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        id_col: str,
        text_col: str,
        passthrough_cols: Sequence[Column] = (),
        block_bytes: int = BLOCK_BYTES,
        fan_out: int = FAN_OUT,
    ):
        if fan_out < 2:
            raise ValueError("A block has to write to at least two others")
        keyed_df = docs_df.select(
            named(id_col).cast("long").alias("id"),
            text_or_empty(text_col).cast("binary").alias("text"),
            *passthrough_cols,
        ).withColumn("ticket", xxhash64("id", "text"))
        row_bytes = octet_length("text") + _ROW_BYTES
        key_sizes_df = keyed_df.groupBy("ticket").agg(
            F.sum(row_bytes).alias("bytes"),
            (F.sum(row_bytes) - F.max(row_bytes)).alias("repeated"),
        )
        total_bytes, max_duplicate_bytes = (
            key_sizes_df.agg(F.sum("bytes"), F.max("repeated")).na.fill(1).first()
        )
        min_blocks = min(
            get_shuffle_partitions(docs_df.sparkSession), total_bytes // _SMALLEST_BLOCK
        )
        self.count = max(-(-total_bytes // block_bytes), min_blocks)
        self._network = Network.spanning(self.count, fan_out)
        if max_duplicate_bytes > total_bytes // self.count:
            keyed_df = _disambiguate_tickets(
                keyed_df,
                key_sizes_df.where(col("repeated") > total_bytes // self.count),
            )
        block_id = pmod("ticket", lit(self.count)).cast("int")
        # All methods below group the same plan, so Spark shuffles the texts once and reuses them.
        self._rows = keyed_df.withColumn("block", block_id).drop("ticket")

    def on_receipt(
        self,
        incoming: Mail,
        handler: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Call ``handler`` with each block and its incoming messages, sorted by sender."""
        carrier = incoming.carrier

        def process_block(docs: pa.Table, bundles: pa.Table) -> pa.Table:
            return handler(
                _sort_documents(docs), carrier.opened(bundles).sort_by("sender")
            )

        return (
            self._rows.groupBy("block")
            .cogroup(incoming.by_receiver)
            .applyInArrow(process_block, schema)
        )

    def send_on_receipt(
        self,
        incoming: Mail,
        handler: Callable[[pa.Table, pa.Table], pa.Table],
        payload_schema: str,
    ) -> Mail:
        """Like ``on_receipt``, but ``handler`` returns messages to send, with ``payload_schema``."""
        carrier = Carrier.of(self._network, payload_schema)

        def build_bundles(docs: pa.Table, messages: pa.Table) -> pa.Table:
            return carrier.bundled(handler(docs, messages), get_block_id(docs))

        return carrier.deliver(self.on_receipt(incoming, build_bundles, BUNDLE_SCHEMA))

    def tally(self, hash_fn: Callable[[pa.Table], np.ndarray]) -> Mail:
        """Count each hash across the corpus and return the responses for ``totals`` to read.

        Each block pre-aggregates its counts and sends each hash once, which avoids hot keys. Only
        32 bits of a hash are shuffled, so collisions can overcount. Totals are never too low and
        are consistent across blocks.
        """
        num_blocks = self.count
        carrier = Carrier.of(self._network, "keys array<int>, times array<int>")

        def build_partial_counts(docs: pa.Table) -> pa.Table:
            keys, run_offsets = run_length_encode(
                np.sort(make_routing_keys(hash_fn(_sort_documents(docs)), num_blocks))
            )
            receivers, offsets = run_length_encode(get_target_block(keys))
            messages = pa.table(
                {
                    **route(receivers, docs),
                    "keys": to_list_array(keys.astype(np.int32), offsets),
                    "times": to_list_array(
                        np.diff(run_offsets).astype(np.int32), offsets
                    ),
                }
            )
            return carrier.bundled(messages, get_block_id(docs))

        def merge_counts(messages: pa.Table) -> pa.Table:
            key_indices = (
                get_column_array(messages, "keys")
                .flatten()
                .dictionary_encode()
                .indices.to_numpy()
            )
            sums = np.bincount(
                key_indices, flatten_list_column(messages, "times")
            ).clip(max=2**31 - 1)
            total_counts = to_list_array(
                sums.astype(np.int32)[key_indices], get_list_offsets(messages, "keys")
            )
            return pa.table({**swap_sender_receiver(messages), "totals": total_counts})

        partial_counts = carrier.deliver(
            self._rows.groupBy("block").applyInArrow(
                build_partial_counts, BUNDLE_SCHEMA
            )
        )
        return partial_counts.answered(merge_counts, "totals array<int>")


def totals(hashes: np.ndarray, responses: pa.Table, num_blocks: int) -> np.ndarray:
    """Return each hash's corpus-wide count. ``hashes`` must be all this block sent to ``tally``."""
    return flatten_list_column(responses, "totals")[
        np.unique(make_routing_keys(hashes, num_blocks), return_inverse=True)[1]
    ]


def make_routing_keys(hashes: np.ndarray, num_blocks: int) -> np.ndarray:
    """Pack each hash's target block into the high 32 bits and its fingerprint into the low 32."""
    return (hashes >> _HALF_BITS) % np.uint64(num_blocks) << _HALF_BITS | hashes.astype(
        np.uint32
    )


def get_target_block(keys: np.ndarray) -> np.ndarray:
    return (keys >> _HALF_BITS).astype(np.int32)


def get_block_id(docs: pa.Table) -> int:
    return docs["block"][0].as_py()


def get_global_row_ids(docs: pa.Table) -> np.ndarray:
    """Return an ID for each row of a block that is unique across the corpus."""
    return docs["block"].to_numpy().astype(np.int64) << 32 | np.arange(docs.num_rows)


def route(receivers: np.ndarray, docs: pa.Table) -> dict[str, np.ndarray]:
    sender = np.full(len(receivers), get_block_id(docs), np.int32)
    return {"receiver": receivers, "sender": sender}


def swap_sender_receiver(messages: pa.Table) -> dict[str, pa.ChunkedArray]:
    return {"receiver": messages["sender"], "sender": messages["receiver"]}


def flatten_list_column(messages: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column across all messages into a single array."""
    return get_column_array(messages, name).flatten().to_numpy()


def get_list_offsets(messages: pa.Table, name: str) -> np.ndarray:
    return lengths_to_offsets(
        get_column_array(messages, name).value_lengths().to_numpy()
    )


def _disambiguate_tickets(df: DataFrame, skewed_keys_df: DataFrame) -> DataFrame:
    """Salt skewed ``ticket`` keys per row, materializing the result so retries see the same keys."""
    skewed_keys_df = materialize(skewed_keys_df.select("ticket"))
    salted_key = xxhash64(monotonically_increasing_id())
    salted_df = materialize(
        df.join(skewed_keys_df, "ticket", "semi").withColumn("ticket", salted_key)
    )
    return df.join(skewed_keys_df, "ticket", "anti").unionByName(salted_df)


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("id", "ascending"), ("text", "ascending")])
