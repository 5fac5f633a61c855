"""Small synthetic corpora and simple reference implementations for the tests."""

import random
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's  we'LL \n\n  don't\t12,345.6     x  ",
    "naïve Straße ÉCOLE ΟΔΟΣ 日本語 の テキスト 🙂🙂 é ́x",
    "nul\x00inside \x1c \x85 and <|endoftext|>  <|endoftext|> <|ENDOFTEXT|> a\n <|startoftext|>",
    "a" * 5000,
    "ab " * 3000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ta rn é ko mi su ßa le Do ri un ve 日".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng.randrange(10**9), 1)
    return " ".join(words)


def make_corpus_with_duplicates() -> list[tuple[int | None, str | None]]:
    """Build a corpus with exact duplicates, near-duplicates and a passage shared by many documents.

    It also includes edge-case texts and negative, null and duplicate IDs.
    """
    passage, base_text = prose(1, 30), prose(2, 150)
    texts = [prose(seed, 40) for seed in range(10, 40)]
    texts += [
        f"{prose(seed, seed % 9)} {passage}\n{prose(-seed, 7)}"
        for seed in range(40, 80)
    ]
    texts += [apply_random_edits(base_text, seed, seed % 7) for seed in range(40)]
    texts += [
        base_text.replace(" ", " \n"),
        base_text.upper(),
        passage[:49],
        passage[:60],
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [
        f"{prose(3, 20)} {prose(3, 20)}",
        prose(4, 9000),
        prose(4, 9000)[7000:20000],
    ]
    random.Random(0).shuffle(texts)
    rows = [(3 * index - 50, text) for index, text in enumerate(texts)]
    return [
        *rows,
        rows[5],
        (rows[6][0], prose(5, 30)),
        (None, base_text),
        (None, prose(6, 30)),
    ]


def make_skewed_corpus() -> list[tuple[int | None, str | None]]:
    """Build a corpus dominated by exact copies of two rows, including their IDs.

    One has near-duplicates with a lower and a higher ID; the other is all null.
    """
    text = prose(7, 60)
    rows = [(doc_id, prose(doc_id, 60)) for doc_id in range(100, 200)]
    return [
        *rows,
        (1, f"{text} before"),
        (9, f"{text} after"),
        *[(5, text), (None, None)] * 200,
    ]


def least_reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(set(nodes)):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
