"""Synthetic test documents and pure-Python reference implementations of the operators."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n\t ",
    "x",
    "?!",
    "É ß İ ǅ ς",
    "😀 日本語 のテキスト",
    "a\x00b\r\nc d e",
    "w" * 30_000,
]

# Names that the operators use for their internal columns.
COLLIDING_COLUMNS = tuple(
    "node root bucket hash shard digest first_id start ids queue _key _lane _match a.b".split()
)


def prose(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds share no phrases."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark, texts: Iterable[str | None] | Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame that includes ``COLLIDING_COLUMNS``. Ids start at 0 unless given explicitly."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            "source string",
            *[f"`{name}` string" for name in COLLIDING_COLUMNS],
        ]
    )
    padded_rows = [
        (*row, *["web"] * (3 - len(row)), *COLLIDING_COLUMNS) for row in rows
    ]
    return spark.createDataFrame(padded_rows, schema).coalesce(partitions).checkpoint()


def collect_by_doc_id(result: DataFrame, column: str) -> dict:
    """Collect ``column`` into a dict keyed by ``doc_id``, asserting that any colliding columns are unchanged."""
    rows = result.collect()
    if "a.b" in result.columns:
        assert len(set(result.columns)) == len(result.columns)
        assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return {row["doc_id"]: row[column] for row in rows}


def components(items: Mapping, are_linked: Callable[..., bool]) -> dict:
    """Map each key to the smallest key in its connected component by comparing all pairs."""
    roots = {key: key for key in items}
    for left, right in combinations(items, 2):
        if roots[left] != roots[right] and are_linked(items[left], items[right]):
            low, high = sorted((roots[left], roots[right]))
            roots = {key: low if root == high else root for key, root in roots.items()}
    return roots


def shingle_set(text: str | None, n: int = 5) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)
