"""Detect PII, including obfuscated PII, and report its offsets in the original text.

Three transducers normalize the text in order: homoglyphs become ASCII, spelled-out digits become
numerals, and "at" and "dot" become symbols. Each records its edits, so a span found in the
normalized text can be mapped back through all three to the original.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarn.llm.batches import map_texts

PII_KINDS = ("email", "ip", "card", "phone")
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)

# Cyrillic letters, Greek letters and punctuation, mapped to the ASCII characters they resemble.
_HOMOGLYPHS = {
    **dict(
        zip(
            "аеорсухіјѕһԁԛԝАВЕКМНОРСТХУІЈЅ",
            "aeopcyxijshdqwABEKMHOPCTXYIJS",
            strict=True,
        )
    ),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧıɡ", "aikvopuABEZHIKMNOPTYXig", strict=True)),
    **dict(zip("‐‑‒–—−。｡·•∙", "------.....", strict=True)),
}
# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_SYMBOL_BY_NAME = {
    "at": "@",
    "arroba": "@",
    "dot": ".",
    "punkt": ".",
    "punto": ".",
    "plus": "+",
}

_DIGIT = "|".join(sorted(_DIGIT_BY_NAME, key=len, reverse=True))
_SIGN = "|".join(_SYMBOL_BY_NAME)
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER_RUN_PATTERN = re.compile(r"[0-9+][ ().0-9+-]{6,}")
# Any text containing PII matches this pattern. Most texts do not, and RE2 rejects them cheaply.
_PREFILTER_PATTERN = (
    r"(?i)[0-9@]|[^\x00-\x9F\xC0-\xFF]|[\[({<]|\b(?:dot|punkt|punto|arroba)\b"
    rf"|\b(?:(?:{_DIGIT})[ ().,-]*){{4}}"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


class RewrittenText:
    """The output of one transducer, with an offset mapping back to its input."""

    def __init__(
        self, source: str, pattern: re.Pattern, replace: Callable[[re.Match], str]
    ):
        parts, cursor, output_length = [], 0, 0
        self._starts: list[int] = []
        self._edits: list[tuple[int, int, int]] = []
        for match in pattern.finditer(source):
            if (replacement := replace(match)) != match[0]:
                parts += [source[cursor : match.start()], replacement]
                self._starts.append(output_length + match.start() - cursor)
                output_length = self._starts[-1] + len(replacement)
                cursor = match.end()
                self._edits.append((output_length, *match.span()))
        self.text = "".join([*parts, source[cursor:]])

    def source_of(self, start: int, end: int) -> tuple[int, int]:
        """Map the span from ``start`` to ``end`` back to offsets in the source text."""
        return (
            self._source_of_character(start)[0],
            self._source_of_character(end - 1)[1],
        )

    def _source_of_character(self, offset: int) -> tuple[int, int]:
        edit_index = bisect_right(self._starts, offset) - 1
        new_end, old_start, old_end = (
            self._edits[edit_index] if edit_index >= 0 else (0, 0, 0)
        )
        if offset < new_end:
            return old_start, old_end
        return old_end + offset - new_end, old_end + offset - new_end + 1


def detect_pii(
    docs: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns (default: all) and PII ``spans``, sorted by kind and start.

    Offsets count code points and ends are exclusive. A null or empty text has no spans. Spans of
    different kinds may overlap, and an obfuscated span may contain a plain one of the same kind.
    Empty input returns no rows. Texts are never truncated, so a task needs memory for tens of
    times the size of a text.
    """
    return map_texts(
        docs, text_col, lambda texts: [_find_spans_batch(texts)], _SPANS_SCHEMA, keep
    )


def redact(
    docs: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """Like ``detect_pii``, but also add ``redacted``, the text with placeholders like ``[EMAIL]``.

    Overlapping spans share the placeholder of the first. Null text yields an empty string.
    """

    def redact_batch(texts: pa.Array) -> list[list]:
        spans = _find_spans_batch(texts)
        return [list(map(_mask_spans, texts.to_pylist(), spans)), spans]

    return map_texts(
        docs, text_col, redact_batch, f"redacted string, {_SPANS_SCHEMA}", keep
    )


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in the raw text, plus those found only after normalization."""
    spans = set(_find_plain_spans(text))
    stages: list[RewrittenText] = []
    for pattern, replace in _TRANSDUCERS:
        stages.append(
            RewrittenText(stages[-1].text if stages else text, pattern, replace)
        )
    if stages[-1].text != text:
        for kind, start, end, _ in _find_plain_spans(stages[-1].text):
            normalized = stages[-1].text[start:end]
            for stage in reversed(stages):
                start, end = stage.source_of(start, end)
            # Obfuscated emails must end in letters, to avoid false positives like "Lunch @ 12.30".
            is_plausible = kind != "email" or normalized.rpartition(".")[2].isalpha()
            if (
                is_plausible
                and Span(kind, start, end) not in spans
                and normalized != text[start:end]
            ):
                spans.add(Span(kind, start, end, True))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span.kind), span))


def byte_spans(texts: pa.Array) -> list[list[tuple[int, int]]]:
    """Return the start and end UTF-8 byte offsets of the PII spans in each text."""

    def to_byte_offsets(text: str, spans: list[Span]) -> list[tuple[int, int]]:
        byte_offsets = {0: 0}
        for previous, offset in pairwise(
            sorted({0, *(bound for span in spans for bound in span[1:3])})
        ):
            byte_offsets[offset] = byte_offsets[previous] + len(
                text[previous:offset].encode()
            )
        return [(byte_offsets[span.start], byte_offsets[span.end]) for span in spans]

    texts_with_spans = zip(texts, _find_spans_batch(texts))
    return [
        to_byte_offsets(text.as_py(), spans) if spans else []
        for text, spans in texts_with_spans
    ]


def _find_spans_batch(texts: pa.Array) -> list[list[Span]]:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        find_pii_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, dropping any that fail validation."""
    min_start = 0
    # Searching for the "@" first keeps the scan linear on long runs of letters.
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()
    for run in _NUMBER_RUN_PATTERN.finditer(text):
        for kind, pattern, is_valid in _NUMERIC_DETECTORS:
            for match in pattern.finditer(text, *run.span()):
                if is_valid(match[0]):
                    yield Span(kind, *match.span())


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def _fold_to_ascii(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) in ("Cf", "Mn", "Me"):
        return ""
    if (digit := unicodedata.digit(character, None)) is not None:
        return str(digit)
    folded = unicodedata.normalize("NFKC", character)
    folded = _HOMOGLYPHS.get(folded, folded)
    return folded if folded.isascii() else character


def _words_to_digits(match: re.Match) -> str:
    return "".join(
        _DIGIT_BY_NAME.get(name, name) for name in re.findall(_DIGIT, match[0].lower())
    )


def _word_to_symbol(match: re.Match) -> str:
    name = match[match.lastindex].lower()
    return _SYMBOL_BY_NAME.get(name, name)


_NUMERIC_DETECTORS = (
    ("ip", _IP_PATTERN, _is_ip),
    ("card", _CARD_PATTERN, _is_card),
    ("phone", _PHONE_PATTERN, _is_phone),
)
_BRACKETED_TEMPLATE = r" {0,2}[\[({<] ?(%s) ?[\])}>] {0,2}"
_SPELLED_DOT_PATTERN = (
    rf"(?:{_BRACKETED_TEMPLATE % 'dot|punkt|punto|[.]'}| (?:dot|punkt|punto) )"
)
# A bare "at" is a common word, so it is treated as "@" only before an obfuscated domain.
_OBFUSCATED_SYMBOL_PATTERNS = (
    _BRACKETED_TEMPLATE % f"{_SIGN}|[@.]",
    r" (?<=\w )(dot|punkt|punto|arroba|@) (?=\w)",
    rf" (?<=\w )(at) (?=[\w.-]{{1,63}}{_SPELLED_DOT_PATTERN}\w)",
    r"\b(plus) (?=[0-9])",
)
_TRANSDUCERS = (
    (re.compile(r"[^\x00-\x9F\xC0-\xFF]"), _fold_to_ascii),
    (
        re.compile(rf"\b(?:{_DIGIT})\b(?:(?:,? |-)(?:{_DIGIT})\b)*+", re.IGNORECASE),
        _words_to_digits,
    ),
    (re.compile("|".join(_OBFUSCATED_SYMBOL_PATTERNS), re.IGNORECASE), _word_to_symbol),
)
