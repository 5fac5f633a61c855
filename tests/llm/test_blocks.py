"""Tests that blocks stay balanced and messages are batched into few rows at any block count."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tarn.llm.arrays import mix64
from tarn.llm.blocks import BlockedCorpus, totals
from tarn.llm.mail import Carrier
from tarn.llm.parcel_sums import Network
from tests.helpers import rows_of
from tests.llm.samples import DOCS_SCHEMA, make_skewed_corpus


def test_skewed_rows_are_distributed_across_blocks(frame, as_at_scale):
    rows = make_skewed_corpus()
    corpus = BlockedCorpus(
        frame(DOCS_SCHEMA, *rows), "doc_id", "text", block_bytes=9000
    )
    empty_messages = corpus.tally(lambda _: np.zeros(0, np.uint64))
    row_counts_df = corpus.on_receipt(
        empty_messages, lambda docs, _: pa.table({"rows": [docs.num_rows]}), "rows long"
    )
    block_sizes = [size for (size,) in rows_of(row_counts_df)]
    assert len(block_sizes) == corpus.count > 10
    assert sum(block_sizes) == len(rows)
    assert max(block_sizes) < 2 * len(rows) / corpus.count


@pytest.mark.parametrize(
    ("count", "fan_out"), [(1, 2), (7, 7), (8, 7), (27, 3), (50, 8), (33, 2)]
)
def test_routing_delivers_every_message_with_balanced_load(count, fan_out):
    network = Network.spanning(count, fan_out)
    router = Carrier(network, pa.schema({"receiver": pa.int32(), "sender": pa.int32()}))
    node_ids = list(range(count))
    messages_by_node = {
        n: pa.table({"receiver": node_ids[::-1], "sender": [n] * count})
        for n in node_ids
    }
    for hop in range(network.hops):
        incoming = defaultdict(list)
        for node_id, messages in messages_by_node.items():
            batches = router.bundled(messages, node_id, hop)
            assert batches.num_rows <= fan_out and messages.num_rows <= 2 * count
            for batch in batches.to_pylist():
                incoming[batch["station"]].append(batch)
        messages_by_node = {
            n: router.opened(pa.Table.from_pylist(inbox))
            for n, inbox in incoming.items()
        }
    assert {
        n: inbox.sort_by("sender").to_pydict() for n, inbox in messages_by_node.items()
    } == {n: {"receiver": [n] * count, "sender": node_ids} for n in node_ids}


@pytest.mark.parametrize("fan_out", [3, 512])
def test_hash_counts_are_independent_of_hop_count(frame, as_at_scale, fan_out):
    def compute_hashes(docs: pa.Table) -> np.ndarray:
        return mix64((docs["id"].to_numpy() ** 2 % 60).astype(np.uint64))

    def lookup_totals(docs: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.table(
            {
                "id": docs["id"],
                "total": totals(compute_hashes(docs), responses, num_blocks),
            }
        )

    docs = frame(DOCS_SCHEMA, *[(n, "text") for n in range(300)])
    corpus = BlockedCorpus(docs, "doc_id", "text", block_bytes=1000, fan_out=fan_out)
    num_blocks = corpus.count
    expected = Counter(n * n % 60 for n in range(300))
    result_df = corpus.on_receipt(
        corpus.tally(compute_hashes), lookup_totals, "id long, total int"
    )
    assert num_blocks > 9 and rows_of(result_df) == [
        (n, expected[n * n % 60]) for n in range(300)
    ]
