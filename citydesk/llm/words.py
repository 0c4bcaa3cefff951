"""Vectorized 64-bit hashing of words and word n-grams over a batch of texts.

A word is a case-insensitive sequence of letters, marks and digits; each Chinese or Japanese character is its own word.
Punctuation and whitespace act only as separators, so changing case, separators or line wrapping preserves the hashes.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from citydesk.llm.batches import MAX_SLICE_BYTES, lengths_to_offsets, ranges

_SEPARATOR, _LETTER, _IDEOGRAPH = range(3)
# Unicode blocks for kana and CJK unified ideographs.
_UNSPACED_SCRIPT_RANGES = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x32400))

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@cache
def _build_code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables mapping each code point to its character class and a case-insensitive hash."""
    class_table = np.zeros(sys.maxunicode + 1, np.uint8)
    lowercase = np.arange(sys.maxunicode + 1, dtype=np.uint64)
    characters = list(map(chr, range(_UNSPACED_SCRIPT_RANGES[-1][1])))
    class_table[: len(characters)] = [
        unicodedata.category(character)[0] in "LMN" for character in characters
    ]
    lowercase[: len(characters)] = [
        ord(character.lower()[0]) for character in characters
    ]
    for start, end in _UNSPACED_SCRIPT_RANGES:
        class_table[start:end] *= _IDEOGRAPH
    return class_table, mix64(lowercase + 1)


@cache
def _precomputed_powers(base: int) -> np.ndarray:
    return np.full(MAX_SLICE_BYTES + 2, base, np.uint64).cumprod()


def _powers(base: int, count: int) -> np.ndarray:
    cached = _precomputed_powers(base)
    return (
        cached[:count]
        if count <= len(cached)
        else np.full(count, base, np.uint64).cumprod()
    )


class _RollingHash:
    """Polynomial rolling hash that hashes any slice of a pseudorandom sequence from two prefix sums."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_HASH_BASE, len(values)), out=self.sums[1:])
        self.inverses = _powers(_HASH_BASE_INVERSE, len(self.sums))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


class Words:
    """A tokenized batch of texts with consecutively indexed words. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array | list[str]):
        texts = texts if isinstance(texts, list) else texts.to_pylist()
        class_table, char_hashes = _build_code_point_tables()
        self._codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self._text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
        )
        char_classes = class_table.take(self._codes)
        boundaries = (
            np.flatnonzero(
                (char_classes[1:] != char_classes[:-1])
                | (char_classes[1:] == _IDEOGRAPH)
            )
            + 1
        )
        self._starts = boundaries[char_classes[boundaries] != _SEPARATOR]
        self._ends = boundaries[char_classes[boundaries - 1] != _SEPARATOR]
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.hashes = _RollingHash(char_hashes.take(self._codes))(
            self._starts, self._ends
        )

    @cached_property
    def hash_of(self) -> _RollingHash:
        """A callable that hashes word spans given their start (inclusive) and end (exclusive) word indices."""
        return _RollingHash(self.hashes)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of every sequence of exactly ``n`` words within a text."""
        text_idx, first_word = ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - n + 1, 0)
        )
        return text_idx, first_word, self.hash_of(first_word, first_word + n)

    def shingles(
        self, n: int, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``n``-word shingle hashes of each word span, and the offsets delimiting each span's hashes.

        A span with fewer than ``n`` words, including an empty one, yields a single shingle.
        """
        counts = np.maximum(span_ends - span_starts - n + 1, 1)
        span_idx, first_word = ranges(span_starts, counts)
        return self.hash_of(
            first_word, np.minimum(first_word + n, span_ends[span_idx])
        ), lengths_to_offsets(counts)

    def lines(self) -> tuple[np.ndarray, ...]:
        """Return each line's text index, start and exclusive end word indices, and start and end code point offsets."""
        newlines = np.flatnonzero(self._codes == ord("\n"))
        text_idx = (
            np.searchsorted(self._text_starts, newlines[:-1] + 1, side="right") - 1
        )
        word_offsets = np.searchsorted(self._starts, newlines)
        text_start = self._text_starts[text_idx]
        return (
            text_idx,
            word_offsets[:-1],
            word_offsets[1:],
            newlines[:-1] + 1 - text_start,
            newlines[1:] - text_start,
        )

    def extents(
        self, text_idx: np.ndarray, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of word spans in their texts, including trailing punctuation."""
        spaces = np.flatnonzero(self._codes <= ord(" "))
        next_space = spaces[np.searchsorted(spaces, self._ends[span_ends - 1])]
        next_word = np.append(self._starts, len(self._codes))[span_ends]
        text_start = self._text_starts[text_idx]
        return (
            self._starts[span_starts] - text_start,
            np.minimum(next_space, next_word) - text_start,
        )
