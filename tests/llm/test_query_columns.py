"""Test every column of queries with no SQL equivalent against Python and library references."""

import hashlib
import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tarn.llm import queries
from tarn.llm.pii import PII_KINDS
from tests.helpers import rows_of
from tests.llm import test_pii, test_quality, test_tokens
from tests.llm.samples import EDGE_CASE_TEXTS, prose

# All addresses and numbers are fake. The last entry in TEXTS is larger than 1 MB.
PII_TEXT = "é ann@example.org, 192.0.2.17, 4111 1111 1111 1111, +1 202 555 0147; bo [at] example.org"
TEXTS = [
    *EDGE_CASE_TEXTS,
    PII_TEXT,
    "a " * 2048,
    "a " * 2049,
    prose(0, 40),
    f"{prose(1, 900)}\n" * 200,
]

PLACEMENT_COLUMNS = [
    "doc_id",
    "piece",
    "start",
    "ids_crc32",
    "sequence_id",
    "offset",
    "length",
]

library = test_tokens.library


@pytest.fixture(scope="module")
def corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = pa.table({"doc_id": range(len(TEXTS)), "text": TEXTS})
    pq.write_table(documents, corpus_dir / "documents.parquet")
    pq.write_table(documents.select(["doc_id"]), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def numbered() -> list[tuple[int, str]]:
    return [(doc_id, text or "") for doc_id, text in enumerate(TEXTS)]


def test_personal_data(spark, corpus):
    expected = []
    for doc_id, text in numbered():
        spans = test_pii.reference_pii_matches(text)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        plain_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)
        obfuscated_span = f",email:{PII_TEXT.index('bo')}:{len(PII_TEXT)},ip"
        expected.append(
            (
                doc_id,
                *counts,
                digest(plain_spans),
                plain_spans.replace(",ip", obfuscated_span),
                bool(plain_spans),
            )
        )
    assert rows_of(queries.personal_data(spark, corpus)) == expected


def test_bpe_round_trip(spark, corpus, library):
    encoded = [
        (doc_id, text, library.encode_ordinary(text)) for doc_id, text in numbered()
    ]
    assert rows_of(queries.bpe_round_trip(spark, corpus)) == [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, text, ids in encoded
    ]


def test_quality_rules(spark, corpus):
    expected = [
        (doc_id, *test_quality.reference_quality_metrics(text))
        for doc_id, text in numbered()
    ]
    actual = rows_of(queries.quality_rules(spark, corpus).drop("rejected_by"))
    assert actual == [(*row, not row[-1]) for row in expected]


def test_best_fit_packing(spark, corpus):
    packed_rows = rows_of(queries.best_fit_packing(spark, corpus), *PLACEMENT_COLUMNS)
    expected = []
    for doc_id, token_ids in enumerate(
        test_tokens.reference_token_ids("byte_bpe_50k.json", TEXTS)
    ):
        ids = [*token_ids, 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -1024))):
            chunk = ids[max(end - 1024, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append(
                (doc_id, chunk_index, end - len(chunk), checksum, len(chunk))
            )
    assert [(*row[:4], row[-1]) for row in packed_rows] == expected
    assert (
        max(test_tokens.get_sequence_lengths(sorted(row[4:] for row in packed_rows)))
        <= 1024
    )


def test_token_counts(spark, corpus):
    counts = map(len, test_tokens.reference_token_ids("word_bpe_49k.json", TEXTS))
    assert rows_of(queries.token_counts(spark, corpus)) == [
        (doc_id, len(text.encode()), n, n > 2048)
        for (doc_id, text), n in zip(numbered(), counts)
    ]
