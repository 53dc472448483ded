"""Texts and vectors for the corpus tests. All data, including toxic examples, is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "ru", "ne", "so", "pa"],
    "bb": ["sch", "ein", "ung", "ber", "tz", "ich", "ver", "ü"],
    "cc": ["eau", "qué", "oi", "ment", "è", "eux", "ç", "ill"],
    "dd": ["жи", "во", "ть", "ка", "пр", "ен", "ст", "я"],
}

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """score kept size copies key row n node parent rank tile cell place count target
    sources component_id fingerprint perplexity text_key vector _match _salt _place""".split()


def prose(seed: int, words: int = 120, language: str = "aa") -> str:
    """Generate sentences with a heavily skewed word frequency distribution."""
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language]

    def sample_word() -> str:
        return "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))

    lengths = [min(10, words - start) for start in range(0, words, 10)]
    return " ".join(
        " ".join(sample_word() for _ in range(n)).capitalize() + "." for n in lengths
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with newly generated ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = (
            prose(rng.getrandbits(40), 3).replace(" ", "").lower().strip(".")
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build rows covering nulls in each column, empty and long texts, and duplicate rows and IDs."""
    return [
        (-1, None, "aa", "web"),
        (-2, "", None, None),
        (-3, " \t\r\n", "aa", "web"),
        (-4, prose(-4, 60_000), "aa", None),
        (-5, "x" * 70_000, None, "books"),
        (-6, '\x00 ▁ é É 😀 <|endoftext|> ~ "', "aa", "web"),
        *[(-7, prose(-7), "aa", "web")] * 3,
        (-8, prose(-8), "aa", "web"),
        (-8, prose(-9), "aa", "books"),
        (None, prose(-10), "aa", "web"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def reference_split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component using label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while active_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
