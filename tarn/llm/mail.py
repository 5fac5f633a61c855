"""Exchange messages between numbered blocks without shuffling one row per pair of blocks.

A block may send a message to every other block, and with many blocks each message is tiny.
Messages with the same next hop are therefore batched into a *bundle*: a single row holding one
compressed Arrow batch. Each task writes at most ``fan_out`` bundles. With more blocks than that,
messages are routed through a de Bruijn network: each hop shifts one digit of the receiver id into
the router id (the ``station`` column), which equals the receiver id after the last hop. Each
router handles about as much data as one block sends. A route depends only on the sender and
receiver, so a retried task writes the same messages to the same routers.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarn.llm.arrays import run_length_encode
from tarn.llm.parcel_sums import Network

# An extra hop reshuffles all messages, so it only pays off once bundles shrink to a few kilobytes.
FAN_OUT = 2048
BUNDLE_SCHEMA = "station int, parcels binary"

_ROUTE_SCHEMA = "receiver int, sender int"


class Carrier(NamedTuple):
    """Serializes and deserializes messages of one schema within tasks."""

    network: Network
    schema: pa.Schema

    @classmethod
    def of(cls, network: Network, payload_ddl: str) -> "Carrier":
        """Create a carrier for rows of ``receiver``, ``sender`` and the ``payload_ddl`` columns."""
        return cls(
            network,
            to_arrow_schema(StructType.fromDDL(f"{_ROUTE_SCHEMA}, {payload_ddl}")),
        )

    def bundled(self, messages: pa.Table, router_id: int, hop: int = 0) -> pa.Table:
        """Serialize a router's outgoing messages for one hop into ``BUNDLE_SCHEMA`` rows."""
        fan_out, num_hops = self.network
        digits = (
            messages["receiver"].to_numpy().astype(np.int64)
            // fan_out ** (num_hops - 1 - hop)
            % fan_out
        )
        if (np.diff(digits) < 0).any():
            order = np.argsort(digits, kind="stable")
            messages, digits = messages.take(order), digits[order]
        distinct_digits, offsets = run_length_encode(digits)
        columns = [messages[name].combine_chunks() for name in self.schema.names]
        batch = pa.record_batch(columns, schema=self.schema)
        compress = zstandard.ZstdCompressor(level=1).compress
        compressed = [
            compress(batch[start:end].serialize())
            for start, end in pairwise(offsets.tolist())
        ]
        next_router_ids = pa.array(
            router_id * fan_out % fan_out**num_hops + distinct_digits, pa.int32()
        )
        return pa.table(
            {"station": next_router_ids, "parcels": pa.array(compressed, pa.binary())}
        )

    def opened(self, bundles: pa.Table) -> pa.Table:
        """Deserialize bundles into a table of messages, in no particular order."""
        buffers = map(
            zstandard.ZstdDecompressor().decompress, bundles["parcels"].to_pylist()
        )
        batches = [
            pa.ipc.read_record_batch(pa.py_buffer(buffer), self.schema)
            for buffer in buffers
        ]
        return pa.Table.from_batches(batches, self.schema).combine_chunks()

    def deliver(self, bundles: DataFrame) -> "Mail":
        """Route first-hop bundles through the remaining hops and group them by receiver."""
        for hop in range(1, self.network.hops):
            bundles = self._relayed(bundles, hop)
        return Mail(bundles.groupBy("station"), self)

    def _relayed(self, bundles: DataFrame, hop: int) -> DataFrame:
        def relay(incoming: pa.Table) -> pa.Table:
            return self.bundled(self.opened(incoming), _get_router_id(incoming), hop)

        return bundles.groupBy("station").applyInArrow(relay, BUNDLE_SCHEMA)


class Mail(NamedTuple):
    """Bundles grouped by receiving block, with the carrier that deserializes them."""

    by_receiver: GroupedData
    carrier: Carrier

    def answered(
        self, handler: Callable[[pa.Table], pa.Table], payload_ddl: str
    ) -> "Mail":
        """Call ``handler`` on each block's incoming messages and deliver the ones it returns."""
        request_carrier = self.carrier
        response_carrier = Carrier.of(self.carrier.network, payload_ddl)

        def handle_requests(incoming: pa.Table) -> pa.Table:
            return response_carrier.bundled(
                handler(request_carrier.opened(incoming)), _get_router_id(incoming)
            )

        return response_carrier.deliver(
            self.by_receiver.applyInArrow(handle_requests, BUNDLE_SCHEMA)
        )


def _get_router_id(bundles: pa.Table) -> int:
    return bundles["station"][0].as_py()
