"""Test encoding, token counting and packing against tokenizer libraries and naive best-fit."""

import base64
import struct
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import repeat
from tokenizers import Tokenizer

from tarn.llm import bpe, packing
from tarn.llm.token_counts import count_tokens
from tarn.llm.vocabulary import TokenizerFile, read_vocabulary
from tests.helpers import list_data_files, sort_rows, rows_of
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(n, 150 * n) for n in range(8)),
    prose(9, 400).replace(" ", ""),
]
FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　aSé́Σ日7.'", "'s", "  ", "the", "<|endoftext|>"]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5
)


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(bytes.split, read_vocabulary(RANKS_FILE).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    texts, content = [text or "" for text in texts], read_vocabulary(name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_proto=content).encode(texts)
    encodings = Tokenizer.from_buffer(content).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    bin_sizes: list[int] = []
    for length in sorted(lengths, reverse=True):
        if candidates := [size for size in bin_sizes if size + length <= capacity]:
            bin_sizes[bin_sizes.index(max(candidates))] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


def get_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return the sorted sequence lengths, asserting that each sequence is packed contiguously."""
    sequence_lengths: dict[int, int] = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


def test_bpe_matches_tiktoken_and_round_trips(frame, library):
    docs_df = frame(DOCS_SCHEMA, *enumerate(TEXTS))
    for result_df in (
        bpe.decode(bpe.encode(docs_df, RANKS_FILE), RANKS_FILE),
        bpe.round_trip(docs_df, RANKS_FILE),
    ):
        assert rows_of(result_df, "doc_id", "ids", "decoded") == [
            (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
            for doc_id, text in enumerate(TEXTS)
        ]


def test_bpe_matches_tiktoken_across_batches(spark, data_dir, library):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    tripled_df = docs_df.select("doc_id", repeat("text", 3).alias("text")).coalesce(1)
    for text, ids in bpe.encode(tripled_df, RANKS_FILE, keep=["text"]).collect():
        assert ids == library.encode_ordinary(text)


def test_pretokenization_matches_tiktoken_across_unicode(library):
    encode = bpe.text_encoder((bpe.read_ranks(RANKS_FILE), bpe.SPLIT_PATTERN))
    all_chars = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    byte_ranks, edge_case_chars = {bytes([byte]): byte for byte in range(256)}, set(
        "é٣\u2028\ue000"
    )
    for char_class in (r"\p{L}", r"\p{N}", r"\s"):
        matcher = tiktoken.Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        tiktoken_matches = bytes(matcher.encode_ordinary(all_chars)).decode()
        edge_case_chars |= set(tiktoken_matches) ^ set(
            regex.findall(char_class, all_chars)
        )
    texts = [f"a{character}'s 1{character}'s" for character in sorted(edge_case_chars)]
    assert encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_bpe_matches_tiktoken_on_arbitrary_text(library):
    encode = bpe.text_encoder((bpe.read_ranks(RANKS_FILE), bpe.SPLIT_PATTERN))

    @given(EDGE_CASE_TEXTS_STRATEGY)
    @settings(deadline=None, derandomize=True, max_examples=300)
    def check(texts):
        ids = encode(pa.array(["skipped", *texts], pa.string())[1:]).to_pylist()
        assert ids == [library.encode_ordinary(text) for text in texts]

    check()


@pytest.mark.parametrize("size", [3, 5, 64, 65, 1001])
def test_bpe_merges_leftmost_pair_on_ties(size):
    encoder = bpe.BpeEncoder([bytes([byte]) for byte in range(256)] + [b"aa"])
    assert encoder(pa.array([b"a" * size])).to_pylist() == [
        [256] * (size // 2) + [97] * (size % 2)
    ]


def test_unknown_ids_decode_to_null(frame):
    df = frame(
        "n int, ids array<int>", (0, None), (1, [-1]), (2, [64, 10**6]), (3, [None])
    )
    decoded = dict(rows_of(bpe.decode(df, RANKS_FILE), "n", "decoded"))
    assert decoded == {0: b"", 1: None, 2: None, 3: None}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    encode_by_word, encode_full_text = (
        TokenizerFile.read(name, by_word).encoder(spark)() for by_word in (True, False)
    )

    @given(EDGE_CASE_TEXTS_STRATEGY)
    @settings(deadline=None, max_examples=300)
    def check(texts):
        batch = pa.array(texts, pa.string())
        assert encode_by_word(batch).to_pylist() == encode_full_text(batch).to_pylist()

    check()


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(frame, folder, as_at_scale, name):
    rows = [
        *enumerate(TEXTS),
        (4, TEXTS[4]),
        (4, "another"),
        (None, TEXTS[5]),
        (None, "a  b"),
    ]
    tokenizer = TokenizerFile.read(name, by_word=name.endswith(".json"))
    expected_ids = reference_token_ids(name, [text for _, text in rows])
    assert rows_of(
        count_tokens(frame(DOCS_SCHEMA, *rows), tokenizer, folder)
    ) == sort_rows(
        (doc_id, len((text or "").encode()), len(ids), False)
        for (doc_id, text), ids in zip(rows, expected_ids)
    )


def test_cache_appends_only_distinct_misses(spark, frame, folder):
    def get_cache_hits(name: str, *texts: str) -> list[bool]:
        counts_df = count_tokens(
            frame(DOCS_SCHEMA, *enumerate(texts)), TokenizerFile.read(name), folder
        )
        return [cached for _, cached in rows_of(counts_df, "doc_id", "was_cached")]

    assert (
        get_cache_hits("word_bpe_49k.json", "a b", "a b", "a \n b", "c") == [False] * 4
    )
    assert spark.read.parquet(folder).count() == 2
    assert get_cache_hits("word_bpe_49k.json", "a\tb", "d") == [True, False]
    files = list_data_files(folder)
    assert get_cache_hits("word_bpe_49k.json", "c", "d") == [True, True]
    assert list_data_files(folder) == files
    assert get_cache_hits("byte_bpe_50k.json", "a b", "a\tb") == [False, False]
    assert spark.read.parquet(folder).count() == 5


@given(st.lists(st.integers(1, 24), max_size=80))
def test_packing_plan_matches_best_fit_decreasing(lengths):
    placements = []
    ranks_by_length = defaultdict(list)
    for slots in packing.plan_slots(Counter(lengths), 24):
        for slot_index in range(slots.pieces):
            sequence_index, position = divmod(slot_index, slots.per_sequence)
            offset = slots.first_offset + position * slots.length
            placements.append(
                (slots.first_sequence + sequence_index, offset, slots.length)
            )
            ranks_by_length[slots.length].append(slots.first_rank + slot_index)
    assert get_sequence_lengths(placements) == reference_best_fit(lengths, 24)
    assert ranks_by_length == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert (
        len(packing.plan_slots({n: 10**9 + n**3 for n in range(1, 1025)}, 1024)) < 5000
    )


def test_packed_sequences_contain_each_token_exactly_once(frame, as_at_scale):
    name, capacity = "byte_bpe_50k.json", 64
    rows = [
        *enumerate(TEXTS),
        (None, "no id"),
        (3, "x"),
        (50, " a" * 63),
        (51, " a" * 64),
    ]
    chunks_df = packing.chunk_documents(
        frame(DOCS_SCHEMA, *rows), TokenizerFile.read(name, True), 2, capacity
    )
    placements_df = packing.assign_slots(chunks_df, capacity)
    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(name, [text for _, text in rows])
    ):
        ids, starts = [*ids, 2], [
            0,
            *range(len(ids) % capacity + 1, len(ids) + 1, capacity),
        ]
        for chunk_index, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(ids)])
        ):
            packed = struct.pack(f"<{end - start}I", *ids[start:end])
            expected.append((doc_id, chunk_index, start, end - start, packed))
    assert rows_of(
        placements_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected)
    sequence_lengths = get_sequence_lengths(
        rows_of(placements_df, "sequence_id", "offset", "length")
    )
    assert sequence_lengths == reference_best_fit(
        [row[3] for row in expected], capacity
    )
    sequences = dict(
        rows_of(packing.assemble_sequences(placements_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in rows_of(
        placements_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_assign_slots_rejects_oversized_chunk(frame):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.assign_slots(frame("length long", (9,)), 8)
