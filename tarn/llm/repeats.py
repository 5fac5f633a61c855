"""Find duplicate windows in a corpus by routing equal windows to the same shard and indexing it.

The corpus is too large for a single index, and searching every shard for every document is
quadratic. Instead, each window is keyed by an *anchor*: its minimizer, the minimum hash of its
short n-grams. Equal windows have equal anchors. Most adjacent windows also share an anchor, and
are shuffled together as one *passage*.

1. Count the documents per anchor. A passage whose anchor occurs in only one document is skipped.
2. Partition the remaining passages by anchor. To limit skew, passages with a hot anchor are split
   into single windows, each partitioned by its own hash.
3. Index each shard's distinct passages to find the earliest document containing each window.
4. Send the windows that occur in an earlier document back to their source block.

Hashes are used only for routing. Window equality is always checked on the text itself.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarn.llm import arrays, blocks
from tarn.llm.arrays import (
    Bytes,
    WordSpans,
    changes,
    expand_counts,
    to_list_array,
    lengths_to_offsets,
    run_length_encode,
)
from tarn.llm.batches import OutputLayout, get_column_array
from tarn.llm.blocks import BlockedCorpus, flatten_list_column

NO_DOCUMENT_ID = np.iinfo(np.int64).max
SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"
HOT_KEY_THRESHOLD = 2**14

Symbols = Bytes | WordSpans

_CHUNK, _SHARD_BYTES = 2**15, 2**17
_PASSAGES_SCHEMA = (
    "holders array<long>, starts array<int>, anchors array<int>, texts array<binary>, "
    "settled array<int>"
)


class Passages(NamedTuple):
    """Runs of consecutive windows in one document that share an anchor.

    ``windows`` is the number of windows in each run.
    """

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def take(self, selection: np.ndarray) -> "Passages":
        return Passages(*(values[selection] for values in self))

    def cut(self, max_windows: int) -> "Passages":
        parent_idx, split_idx = expand_counts(-(-self.windows // max_windows))
        window_counts = np.minimum(
            self.windows[parent_idx] - split_idx * max_windows, max_windows
        )
        return Passages(
            self.starts[parent_idx] + split_idx * max_windows,
            window_counts,
            self.anchors[parent_idx],
        )


@dataclass(frozen=True)
class RepeatSearch:
    """Search for windows of ``width`` symbols that also occur in a document with a smaller id.

    ``read`` tokenises flat bytes into symbols. ``earliest`` performs the index lookup: given a
    shard's passages, the minimum and maximum id of the documents containing each, and the width,
    it returns the earliest document id for every window. It may return ``NO_DOCUMENT_ID`` where
    that id is not less than the passage's maximum id. An anchor that occurs in more than ``crowd``
    documents is treated as a hot key.
    """

    width: int
    read: Callable[[np.ndarray, np.ndarray], Symbols]
    earliest: Callable[[Symbols, np.ndarray, np.ndarray, int], np.ndarray]
    crowd: int = HOT_KEY_THRESHOLD

    def run(
        self,
        documents: BlockedCorpus,
        layout: OutputLayout,
        build_columns: Callable[[Symbols, np.ndarray], Sequence],
    ) -> DataFrame:
        """Run the search and return the documents with the added output columns.

        ``build_columns`` computes those columns from a block's symbols and its repeat mask.
        """

        def build_output(docs: pa.Table, responses: pa.Table) -> pa.Table:
            symbols = self._symbols(docs)
            starts, ends = flatten_list_column(responses, "spans").reshape(-1, 2).T
            is_repeat = arrays.coverage_mask(symbols.offsets[-1], starts, ends)
            return layout.table(docs, build_columns(symbols, is_repeat))

        anchor_counts = documents.tally(self._anchors_by_document)
        requests = documents.send_on_receipt(
            anchor_counts, partial(self._send, documents.count), _PASSAGES_SCHEMA
        )
        repeat_spans = requests.answered(self._search, "spans array<int>")
        return layout.restore(
            documents.on_receipt(repeat_spans, build_output, layout.schema)
        )

    def _symbols(self, docs: pa.Table) -> Symbols:
        return self.read(*arrays.flatten_bytes(get_column_array(docs, "text")))

    def _passages(self, hashes: np.ndarray, offsets: np.ndarray) -> Passages:
        ngram_size = max(self.width // 2 - 1, min(self.width, 6))
        ngrams_per_window = self.width - ngram_size + 1
        has_window = np.diff(offsets) >= self.width
        range_starts = offsets[:-1][has_window]
        range_ends = offsets[1:][has_window] - self.width + 1
        is_window = arrays.coverage_mask(len(hashes), range_starts, range_ends)
        is_boundary = changes(is_window)
        is_boundary[range_starts] = True
        parts = [Passages(offsets[:0], offsets[:0], np.zeros(0, np.uint64))]
        for chunk_start in range(0, len(hashes) - self.width + 1, _CHUNK):
            chunk = hashes[chunk_start : chunk_start + _CHUNK + self.width - 1].astype(
                np.uint64
            )
            minimizers = _sliding_minimum(
                arrays.rolling_hashes(chunk, ngram_size), ngrams_per_window
            )
            starts = np.flatnonzero(
                changes(minimizers)
                | is_boundary[chunk_start : chunk_start + len(minimizers)]
            )
            window_counts = np.diff(starts, append=len(minimizers))
            parts.append(
                Passages(chunk_start + starts, window_counts, minimizers[starts])
            )
        starts, window_counts, minimizers = map(np.concatenate, zip(*parts))
        return (
            Passages(starts, window_counts, arrays.mix64(minimizers))
            .take(is_window[starts])
            .cut(ngrams_per_window)
        )

    def _anchors_by_document(self, docs: pa.Table) -> np.ndarray:
        symbols = self._symbols(docs)
        starts, _, anchors = self._passages(symbols.hashes(), symbols.offsets)
        order = np.argsort(anchors, kind="stable")
        rows = np.searchsorted(symbols.offsets, starts, "right")
        return anchors[order][changes(anchors[order]) | changes(rows[order])]

    def _send(
        self, num_blocks: int, docs: pa.Table, anchor_counts: pa.Table
    ) -> pa.Table:
        symbols = self._symbols(docs)
        hashes = symbols.hashes()
        data = symbols.data.tobytes()
        ids = docs["id"].fill_null(NO_DOCUMENT_ID).to_numpy()
        local_duplicates: list[Passages] = []

        def get_ends(passages: Passages) -> np.ndarray:
            return passages.starts + passages.windows + self.width - 1

        def get_doc_ids(passages: Passages) -> np.ndarray:
            return ids[np.searchsorted(symbols.offsets, passages.starts, "right") - 1]

        def get_texts(passages: Passages) -> list[bytes]:
            starts, ends = symbols.byte_spans(passages.starts, get_ends(passages))
            return [
                data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]

        def deduplicate(passages: Passages) -> Passages:
            """Keep each passage only for the earliest document in this block that contains it.

            Later copies need no lookup and are recorded in ``local_duplicates``.
            """
            doc_ids = get_doc_ids(passages)
            encoded = pa.array(get_texts(passages), pa.binary()).dictionary_encode()
            is_duplicate = (
                doc_ids > _min_per_key(encoded, doc_ids)[encoded.indices.to_numpy()]
            )
            local_duplicates.append(passages.take(is_duplicate))
            return passages.take(~is_duplicate)

        passages = self._passages(hashes, symbols.offsets)
        doc_freq = blocks.totals(passages.anchors, anchor_counts, num_blocks)
        regular_passages = deduplicate(
            passages.take((doc_freq > 1) & (doc_freq <= self.crowd))
        )
        hot_windows = deduplicate(
            deduplicate(passages.take(doc_freq > self.crowd)).cut(1)
        )
        window_hashes = np.zeros(len(hot_windows.starts), np.uint64)
        for i in range(self.width):
            window_hashes = arrays.mix64(window_hashes ^ hashes[hot_windows.starts + i])
        candidates = Passages(
            *map(
                np.concatenate,
                zip(regular_passages, hot_windows._replace(anchors=window_hashes)),
            )
        )
        keys = blocks.make_routing_keys(candidates.anchors, num_blocks)
        candidates = candidates.take(np.argsort(keys))
        keys = np.sort(keys)
        receivers, offsets = run_length_encode(blocks.get_target_block(keys))
        # An extra message with no passages carries the local duplicate spans to the final step.
        receivers = np.append(receivers, blocks.get_block_id(docs)).astype(np.int32)
        offsets = np.append(offsets, len(keys))
        duplicates = Passages(*map(np.concatenate, zip(*local_duplicates)))
        spans = np.column_stack(
            arrays.merge_intervals(duplicates.starts, get_ends(duplicates))
        ).ravel()
        return pa.table(
            {
                **blocks.route(receivers, docs),
                "holders": to_list_array(get_doc_ids(candidates), offsets),
                "starts": to_list_array(candidates.starts.astype(np.int32), offsets),
                "anchors": to_list_array(keys.astype(np.int32), offsets),
                "texts": to_list_array(
                    pa.array(get_texts(candidates), pa.binary()), offsets
                ),
                "settled": to_list_array(
                    spans.astype(np.int32), [0] * len(receivers) + [len(spans)]
                ),
            }
        )

    def _search(self, messages: pa.Table) -> pa.Table:
        texts = get_column_array(messages, "texts").flatten()
        doc_ids = flatten_list_column(messages, "holders")
        anchors = flatten_list_column(messages, "anchors")
        order = np.argsort(anchors)
        encoded = texts.take(order).dictionary_encode()
        doc_ids = doc_ids[order]
        text_idx = encoded.indices.to_numpy()
        earliest_ids, offsets = self._earliest_in_shards(
            encoded, doc_ids, anchors[order]
        )

        passage_idx, window_idx = expand_counts(np.diff(offsets)[text_idx])
        is_repeat = (
            earliest_ids[offsets[text_idx][passage_idx] + window_idx]
            < doc_ids[passage_idx]
        )
        # Pack the message index into the upper 32 bits so spans from different blocks never merge.
        message_idx = arrays.offsets_to_parent_indices(
            blocks.get_list_offsets(messages, "starts")
        )
        positions = (message_idx << 32 | flatten_list_column(messages, "starts"))[order]
        repeat_starts = (positions[passage_idx] + window_idx)[is_repeat]
        message_idx = arrays.offsets_to_parent_indices(
            blocks.get_list_offsets(messages, "settled")
        )
        local_spans = message_idx << 32 | flatten_list_column(messages, "settled")
        starts = np.append(repeat_starts, local_spans[::2])
        ends = np.append(repeat_starts + self.width, local_spans[1::2])
        spans = np.column_stack(arrays.merge_intervals(starts, ends)).ravel()
        span_offsets = np.searchsorted(spans >> 32, np.arange(messages.num_rows + 1))
        responses = {
            **blocks.swap_sender_receiver(messages),
            "spans": to_list_array(spans.astype(np.int32), span_offsets),
        }
        return pa.table(responses).filter(np.diff(span_offsets) > 0)

    def _earliest_in_shards(
        self, encoded: pa.DictionaryArray, doc_ids: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the earliest document id per window, and window offsets per distinct passage.

        Passages must be sorted by anchor. Shards are sized to fit in the CPU cache, and passages
        with the same anchor are never split across shards.
        """
        min_ids = _min_per_key(encoded, doc_ids)
        max_ids = ~_min_per_key(encoded, ~doc_ids)
        anchors = _min_per_key(encoded, anchors)
        anchor_byte_offsets = arrays.flatten_bytes(encoded.dictionary)[1][
            np.searchsorted(anchors, anchors)
        ]
        earliest_ids = [min_ids[:0]]
        window_counts = [min_ids[:0]]
        for start, end in pairwise(
            run_length_encode(anchor_byte_offsets // _SHARD_BYTES)[1].tolist()
        ):
            shard = self.read(*arrays.flatten_bytes(encoded.dictionary[start:end]))
            earliest_ids.append(
                self.earliest(shard, min_ids[start:end], max_ids[start:end], self.width)
            )
            window_counts.append(np.diff(shard.offsets) - self.width + 1)
        return np.concatenate(earliest_ids), lengths_to_offsets(
            np.concatenate(window_counts)
        )


def mask_to_spans(is_repeat: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return each document's maximal runs of repeated symbols as document-relative spans."""
    is_boundary = np.append(changes(is_repeat), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1][is_repeat[boundaries[:-1]]]
    ends = boundaries[1:][is_repeat[boundaries[:-1]]]
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = offsets[arrays.offsets_to_parent_indices(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return to_list_array(spans, span_offsets)


def _min_per_key(keys: pa.DictionaryArray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(len(keys.dictionary), NO_DOCUMENT_ID)
    np.minimum.at(min_values, keys.indices.to_numpy(), values.astype(np.int64))
    return min_values


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
