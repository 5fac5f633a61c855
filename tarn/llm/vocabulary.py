"""Tokenizer file loading, and a word-level cache that avoids encoding the same word twice."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from tarn.llm.arrays import to_binary_array, flatten_bytes, concat_list_groups
from tarn.llm.batches import broadcast_per_worker

Encoder = Callable[[pa.Array], pa.ListArray]
TOKEN_IDS_TYPE = pa.list_(pa.int32())
CACHE_BATCH_BYTES = 2**22

_MAX_FILE_BYTES = 2**26
_MAX_CACHE_BYTES = 2**25
_ENCODE_BATCH_SIZE = 4096
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def read_vocabulary(path: str) -> bytes:
    """Read a file that must be small enough to broadcast. Bare names resolve to TOKENIZER_DIR."""
    file = (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    )
    if file.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    return file.read_bytes()


@dataclass(frozen=True)
class TokenizerFile:
    """A Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    Set ``by_word`` only if no token spans the space after a word and the tokenizer does not treat
    the start of a text specially. Each distinct word is then encoded only once.
    """

    library: str
    content: bytes
    by_word: bool = False

    @classmethod
    def read(cls, path: str, by_word: bool = False) -> "TokenizerFile":
        library = {".json": "tokenizers", ".model": "sentencepiece"}[Path(path).suffix]
        return cls(library, read_vocabulary(path), by_word)

    def digest(self) -> str:
        """Return a hash of the file content and the library version."""
        library_version = f"{self.library} {version(self.library)}".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()

    def squeezes_white_space(self) -> bool:
        """Check whether the tokenizer collapses each run of whitespace into a single space."""
        if self.library != "tokenizers":
            return False
        config = json.loads(self.content)
        normalizer = config["normalizer"] or {}
        steps = [
            s
            for s in normalizer.get("normalizers", [normalizer])
            if s != {"type": "NFC"}
        ]
        collapse_step = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        added_tokens = [token["content"] for token in config["added_tokens"]]
        return steps[:1] == [collapse_step] and all(
            token.split() == [token] for token in added_tokens
        )

    def encoder(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Broadcast the tokenizer and return a function that tasks call to get its encoder.

        The encoder does not add special tokens, pad or truncate.
        """
        return broadcast_per_worker(
            spark, (self.library, self.content, self.by_word), _load_encoder
        )


class CachingWordEncoder:
    """Encodes texts word by word, caching the token ids of new words until the cache is full.

    Texts are split only before a space that follows a non-whitespace character.
    """

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        split_points = _find_split_points(data, offsets)
        words = to_binary_array(data, split_points).dictionary_encode()
        cache_indices = (
            pc.index_in(words.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        is_new = cache_indices < 0
        new_words = words.dictionary.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode(new_words.cast(pa.string()))])
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        ids_per_word = ids.take(cache_indices).take(words.indices)
        return concat_list_groups(ids_per_word, np.searchsorted(split_points, offsets))


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data[2:] == 32) + 2
    prev_bytes = data[spaces - 1]
    may_follow_space = (prev_bytes <= 32) | (
        (prev_bytes >= 128) & np.isin(data[spaces - 2], _UNICODE_SPACE_BYTES)
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[spaces[~may_follow_space]] = is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)


def _load_encoder(file: tuple[str, bytes, bool]) -> Encoder:
    library, content, by_word = file
    encode_batch = (
        _load_huggingface_encoder(content)
        if library == "tokenizers"
        else _load_sentencepiece_encoder(content)
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        chunks = [
            pa.array(
                encode_batch(texts[start : start + _ENCODE_BATCH_SIZE].to_pylist()),
                TOKEN_IDS_TYPE,
            )
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
        ]
        return pa.chunked_array(chunks, TOKEN_IDS_TYPE).combine_chunks()

    return CachingWordEncoder(encode) if by_word else encode


def _load_huggingface_encoder(content: bytes) -> Callable[[list[str]], list[list[int]]]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _load_sentencepiece_encoder(
    content: bytes,
) -> Callable[[list[str]], list[list[int]]]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: processor.encode(texts, num_threads=1)
