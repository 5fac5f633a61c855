"""Test detection and redaction of plain and obfuscated PII. All addresses and numbers are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarn.llm.pii import PII_KINDS, detect_pii, redact, find_pii_spans
from tests.helpers import rows_of
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose

OBFUSCATED_PII = [
    ("email", "ann.lee [at] example [dot] org"),
    ("email", "ann(AT)mail.example.org"),
    ("email", "ann dot lee at example dot org"),
    ("email", "аnn​＠exаmple．org"),
    ("email", "ann @ example.org"),
    ("ip", "192 dot 0 dot 2 dot 17"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("card", "４１１１ ١١١١ 1111‑1111"),
    ("phone", "plus one two zero two five five five zero one four seven"),
    ("phone", "+eins zwei null zwei fünf fünf fünf null eins vier sieben"),
]
PII_FREE_TEXTS = [
    "Meet me at noon. Look at example.org for one or two dot plots.",
    "version 1.2.3.456, item 4111 1111 1111 1112, +12 345",
    "un deux trois, at the dot",
    "sold 100 shares @ 12.50 each, then lunch @ 12.30",
]


def reference_pii_matches(text: str) -> list[tuple]:
    def is_luhn_valid(digits: str) -> bool:
        weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(digits[::-1]))
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    validators = {
        "email": lambda candidate, digits: True,
        "ip": lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        "card": lambda candidate, digits: 13 <= len(digits) <= 19
        and is_luhn_valid(digits),
        "phone": lambda candidate, digits: 9 <= len(digits) <= 15,
    }
    return [
        (kind, *match.span(), False)
        for kind in PII_KINDS
        for match in re.finditer(patterns[kind], text)
        if validators[kind](match[0], re.sub("[^0-9]", "", match[0]))
    ]


@given(
    st.lists(
        st.sampled_from([*"a_@.. -+(é07", "b.c", "25", "0000", "1.2.", " at ", " dot "])
    )
)
@settings(max_examples=1500)
def test_plain_spans_match_reference(parts):
    text = "".join(parts * 2)
    assert [
        span for span in find_pii_spans(text) if not span.disguised
    ] == reference_pii_matches(text)


@pytest.mark.parametrize("kind, disguise", OBFUSCATED_PII)
def test_obfuscated_spans_map_to_source_offsets(kind, disguise):
    prefix = "🙂 ﬁrst­ two: "
    spans = find_pii_spans(f"{prefix}{disguise}; nine ﬂies")
    assert spans == [(kind, len(prefix), len(prefix) + len(disguise), True)]


def test_spark_detection_matches_local_and_ignores_clean_text(frame):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *PII_FREE_TEXTS,
        prose(0, 500),
        "1" * 100_000 + ".1.1.1",
        "a" * 200_000 + "@",
    ]
    texts = [
        *clean_texts,
        *(obfuscated for _, obfuscated in OBFUSCATED_PII),
        "é a@b.c_d@e.f 10.0.0.1",
    ]
    actual = rows_of(
        detect_pii(frame(DOCS_SCHEMA, *enumerate(texts))), "doc_id", "spans"
    )
    assert actual == [
        (doc_id, find_pii_spans(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert [bool(spans) for _, spans in actual] == [
        text not in clean_texts for text in texts
    ]


def test_redacts_overlapping_spans_once(frame):
    docs_df = frame(
        DOCS_SCHEMA, (1, "é +4222222222222 or ann (at) example.org."), (2, None)
    )
    assert rows_of(redact(docs_df), "doc_id", "redacted") == [
        (1, "é [PHONE] or [EMAIL]."),
        (2, ""),
    ]
