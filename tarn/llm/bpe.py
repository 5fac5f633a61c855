"""Byte-level BPE encoding and decoding using a merge ranks file.

Each pre-tokenized piece starts as one token per byte. A segment tree over the byte positions stores
the rank of the pair starting at each position, so its root is the leftmost lowest-ranked pair. A
merge updates three leaves: the merged token, the absorbed token and the left neighbour. Encoding
``n`` bytes therefore takes ``O(n log n)``, versus ``O(n^2)`` when rescanning after each merge.
"""

import base64
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce

from tarn.llm.arrays import (
    expand_counts,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_list_groups,
)
from tarn.llm.batches import map_column, map_texts, named, broadcast_per_worker
from tarn.llm.vocabulary import (
    TOKEN_IDS_TYPE,
    CACHE_BATCH_BYTES,
    Encoder,
    CachingWordEncoder,
    read_vocabulary,
)

# Pre-tokenization pattern of GPT-2 and its successors. Each matched piece is merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters, followed by numbers, assigned after Unicode 16. The reference encoders for the ranks
# files do not recognise these code points and split on them like any other symbol.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3
    187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
"""
_NEWER_CODE_POINTS_PATTERN = "[%s]" % regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS
)

_NO_PAIR, _GONE = 2**62, -1
_WIDEST_FOREST, _FOREST_LEAVES = 64, 2**17


def encode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize each text and return the ``keep`` columns (default: all) plus the token ``ids``.

    Special tokens are not supported. Null or empty text yields no ids, and rank ties are broken by
    merging the leftmost pair first. Empty input returns no rows. Each text is processed in full,
    regardless of length, and needs task memory of several tens of times its size.
    """
    get_encoder = broadcast_per_worker(
        docs.sparkSession, (read_ranks(ranks_path), pattern), text_encoder
    )
    return map_texts(
        docs,
        text_col,
        lambda texts: [get_encoder()(texts)],
        "ids array<int>",
        keep,
        CACHE_BATCH_BYTES,
    )


def decode(
    df: DataFrame,
    ranks_path: str,
    ids_col: str = "ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode token ids and return the ``keep`` columns (default: all) plus the ``decoded`` bytes.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    get_vocabulary = _broadcast_vocabulary(df.sparkSession, ranks_path)
    ids = coalesce(named(ids_col), array()).cast("array<int>")
    return map_column(
        df,
        ids,
        lambda batch: [_decode_token_ids(batch, get_vocabulary())],
        "decoded binary",
        keep,
    )


def round_trip(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    get_encoder = broadcast_per_worker(
        docs.sparkSession, (read_ranks(ranks_path), pattern), text_encoder
    )
    get_vocabulary = _broadcast_vocabulary(docs.sparkSession, ranks_path)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = get_encoder()(texts)
        return [ids, _decode_token_ids(ids, get_vocabulary())]

    output_schema = "ids array<int>, decoded binary"
    return map_texts(
        docs, text_col, encode_and_decode, output_schema, keep, CACHE_BATCH_BYTES
    )


class BpeEncoder:
    """Encodes pre-tokenized pieces as token ids. ``vocabulary`` lists token bytes by rank."""

    def __init__(self, vocabulary: list[bytes | None]):
        ranks = {
            token: rank for rank, token in enumerate(vocabulary) if token is not None
        }
        self._tokens = pa.array(vocabulary, pa.binary())
        self._of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        self._merged = np.array([*pair_ranks.values(), _GONE])

    def __call__(self, pieces: pa.Array) -> pa.ListArray:
        """Look up in-vocabulary pieces directly and merge the rest in batches bucketed by length."""
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        tokens = self._of_byte[data]
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_GONE).to_numpy()
        in_vocab = vocab_ids != _GONE
        tokens[np.repeat(in_vocab, lengths)] = _GONE
        tokens[starts[in_vocab]] = vocab_ids[in_vocab]
        widths = np.where(
            in_vocab | (lengths < 2), 0, 2 ** np.frexp(lengths - 1)[1].astype(int)
        )
        for width in np.unique(widths[widths > 0]).tolist():
            bucket = np.flatnonzero(widths == width)
            if width > _WIDEST_FOREST:
                for start, end in zip(starts[bucket], offsets[bucket + 1]):
                    tokens[start:end] = self.merge_one(
                        tokens[start:end].tolist(), width
                    )
                continue
            for batch in np.array_split(
                bucket, -(-len(bucket) * width // _FOREST_LEAVES)
            ):
                row, pos = expand_counts(lengths[batch])
                flat_idx = starts[batch][row] + pos
                token_matrix = np.full((len(batch), width + 1), _GONE)
                token_matrix[row, pos] = tokens[flat_idx]
                tokens[flat_idx] = self.merge_many(token_matrix)[row, pos]
        valid_idx = np.flatnonzero(tokens != _GONE)
        return to_list_array(
            tokens[valid_idx].astype(np.int32), np.searchsorted(valid_idx, offsets)
        )

    def merge_one(self, tokens: list[int], width: int) -> list[int]:
        """Apply BPE merges to one piece using a segment tree with ``width`` leaves.

        Absorbed positions are set to ``_GONE``. Each leaf stores ``rank * width + position``, so
        the minimum is the leftmost lowest-ranked pair. A trailing sentinel represents a missing
        neighbour on either side.
        """
        size = len(tokens)
        pair_ranks = self._merged_by_pair
        tokens = [*tokens, _GONE]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        tree = [_NO_PAIR] * (2 * width)

        def update_leaf(pos: int) -> None:
            rank = pair_ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]])
            node = width + pos
            min_key = _NO_PAIR if rank is None else rank * width + pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        for pos in range(size):
            update_leaf(pos)
        while tree[1] != _NO_PAIR:
            rank, pos = divmod(tree[1], width)
            absorbed = next_pos[pos]
            tokens[pos], tokens[absorbed] = rank, _GONE
            next_pos[pos] = next_pos[absorbed]
            prev_pos[next_pos[pos]] = pos
            for changed in (absorbed, pos, max(prev_pos[pos], 0)):
                update_leaf(changed)
        return tokens[:size]

    def merge_many(self, token_matrix: np.ndarray) -> np.ndarray:
        """Vectorized ``merge_one`` for a batch of short pieces, applying one merge per row per pass."""
        num_rows, stride = token_matrix.shape
        width, tokens = stride - 1, token_matrix.ravel()
        next_idx = np.arange(1, token_matrix.size + 1)
        prev_idx = np.arange(-1, token_matrix.size - 1)

        def compute_leaf_keys(flat_idx: np.ndarray, pos: np.ndarray) -> np.ndarray:
            rank = self._merged[
                self._pairs.get_indexer(
                    tokens[flat_idx] << 32 | tokens[next_idx[flat_idx]]
                )
            ]
            return np.where(rank == _GONE, _NO_PAIR, rank * width + pos)

        trees = np.full((num_rows, 2 * width), _NO_PAIR)
        row, pos = np.nonzero(token_matrix[:, 1:] != _GONE)
        trees[row, width + pos] = compute_leaf_keys(row * stride + pos, pos)
        for level_start in (width >> level for level in range(1, width.bit_length())):
            children = trees[:, 2 * level_start : 4 * level_start]
            trees[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        nodes = trees.ravel()
        active_rows = np.arange(num_rows)
        while len(active_rows := active_rows[trees[active_rows, 1] != _NO_PAIR]):
            row_offset = active_rows * stride
            tree_offset = active_rows * 2 * width
            rank, pos = np.divmod(trees[active_rows, 1], width)
            flat_idx = row_offset + pos
            absorbed = next_idx[flat_idx]
            tokens[flat_idx], tokens[absorbed] = rank, _GONE
            next_idx[flat_idx] = next_idx[absorbed]
            prev_idx[next_idx[flat_idx]] = flat_idx
            for changed in (
                absorbed,
                flat_idx,
                np.maximum(prev_idx[flat_idx], row_offset),
            ):
                node = changed - row_offset + width
                min_key = compute_leaf_keys(changed, changed - row_offset)
                for _ in range(width.bit_length()):
                    nodes[tree_offset + node] = min_key
                    node, min_key = node >> 1, np.minimum(
                        min_key, nodes[tree_offset + (node ^ 1)]
                    )
        return token_matrix

    @cached_property
    def _merged_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._merged.tolist()))


def read_ranks(path: str) -> list[bytes | None]:
    """Read a file of ``<base64 token> <rank>`` lines into a list of token bytes indexed by rank."""
    lines = map(bytes.split, filter(None, read_vocabulary(path).splitlines()))
    tokens_by_rank = {
        int(rank): base64.b64decode(token) or None for token, rank in lines
    }
    return [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]


def _broadcast_vocabulary(spark: SparkSession, path: str) -> Callable[[], pa.Array]:
    return broadcast_per_worker(
        spark, read_ranks(path), lambda vocabulary: pa.array(vocabulary, pa.binary())
    )


def _decode_token_ids(ids: pa.ListArray, vocabulary: pa.Array) -> pa.Array:
    flat_ids = ids.flatten()
    in_range = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocabulary))
    )
    token_bytes = vocabulary.take(pc.if_else(in_range, flat_ids, None))
    return pc.binary_join(
        to_list_array(token_bytes, lengths_to_offsets(ids.value_lengths().to_numpy())),
        b"",
    )


def text_encoder(settings: tuple[list[bytes | None], str]) -> Encoder:
    vocabulary, pattern = settings
    bpe_encoder = BpeEncoder(vocabulary)
    splitter = regex.compile(pattern)

    def split_with_masking(text: str) -> list[str]:
        masked_text = regex.sub(_NEWER_CODE_POINTS_PATTERN, "\ufffd", text)
        return [
            text[match.start() : match.end()]
            for match in splitter.finditer(masked_text)
        ]

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        needs_slow_path = (
            splitter.groups
            or pc.any(
                pc.match_substring_regex(texts, _NEWER_CODE_POINTS_PATTERN)
            ).as_py()
        )
        split_texts = map(
            split_with_masking if needs_slow_path else splitter.findall,
            texts.to_pylist(),
        )
        pieces = pa.array(split_texts, pa.list_(pa.binary()), size=len(texts))
        dict_encoded = pieces.values.dictionary_encode()
        ids = bpe_encoder(dict_encoded.dictionary).take(dict_encoded.indices)
        return concat_list_groups(ids, pieces.offsets.to_numpy()).cast(TOKEN_IDS_TYPE)

    # Cache per word only for the default pattern: others might match across the space after a word.
    return (
        CachingWordEncoder(encode_texts) if pattern == SPLIT_PATTERN else encode_texts
    )
