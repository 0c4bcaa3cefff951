"""Seed selection and chaining over rare word pairs, to find candidate passages for alignment with benchmark items.

An alignment's score increases between consecutive matching words only if at most one edit separates them. The words are
then adjacent or one word apart in both texts, so such pairs are used as seeds. Seed hits from a copied passage cluster
near one *diagonal* (the position in the text minus the position in the item), whereas random hits are scattered.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from citydesk.llm.batches import (
    lengths_to_offsets,
    ranges,
    run_starts,
    ship_library,
    text_slices,
)
from citydesk.llm.words import Words, mix64

# Alignment score for a matching word, and penalty for a substitution, insertion or deletion.
MATCH, EDIT = 2, 1
# Maximum chain length in words of the text, and band width in diagonals. Bands overlap by half.
CHAIN_WORDS, BAND = 64, 16

_HASH_BUCKETS = 2**16


class WordPairs(NamedTuple):
    """Word pairs as parallel arrays: text index, both word indices, pair hash and maximum alignment score gain."""

    text: np.ndarray
    first: np.ndarray
    second: np.ndarray
    hash: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, words: Words, with_single_words: bool) -> WordPairs:
        """Build all pairs with positive gain, optionally pairing each word with itself to seed single-word items."""
        parts, mixed_hashes = [], mix64(words.hashes)
        for step, gain in [(0, MATCH)] * with_single_words + list(
            enumerate(range(MATCH, 0, -EDIT), 1)
        ):
            text_idx, first = ranges(
                words.offsets[:-1], np.maximum(np.diff(words.offsets) - step, 0)
            )
            hashes = (
                mixed_hashes[first] + words.hashes[first + step]
                if step
                else words.hashes
            )
            parts.append(
                (
                    text_idx,
                    first,
                    first + step,
                    hashes.view(np.int64),
                    np.full(len(text_idx), gain),
                )
            )
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, rows: np.ndarray) -> WordPairs:
        return WordPairs(*(column[rows] for column in self))


def compute_word_surprisal(texts: DataFrame) -> np.ndarray:
    """Compute corpus-wide word surprisal in bits, as a fixed-size array indexed by hash bucket.

    Words that collide in a bucket are counted together, so frequencies can only be overestimated.
    """
    ship_library(texts.sparkSession)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_HASH_BUCKETS, np.int64)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                np.add.at(
                    counts, Words(batch["text"][row_slice]).hashes % _HASH_BUCKETS, 1
                )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["cell", "n"]
        )

    totals = (
        texts.select("text")
        .mapInArrow(count_words, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.ones(_HASH_BUCKETS)
    counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return np.log2(counts.sum() / counts)


def choose_seeds(
    items: Words, surprisal: np.ndarray, threshold_bits: float
) -> tuple[WordPairs, np.ndarray]:
    """Return the first occurrence of each item's rare pairs, and the fraction of its distinct pairs selected.

    A pair's surprisal is the sum of its words' surprisals, so a leaked item does not make its own pairs look common.
    An item made of common words keeps the rarer half of its pairs.
    """
    lengths = np.diff(items.offsets)
    pairs = WordPairs.of(items, with_single_words=True)
    pairs = pairs.take((pairs.first < pairs.second) | (lengths[pairs.text] == 1))
    pairs = pairs.take(np.lexsort([pairs.first, -pairs.gain, pairs.hash, pairs.text]))
    pairs = pairs.take(run_starts(pairs.text, pairs.hash))
    word_bits = surprisal[items.hashes % _HASH_BUCKETS]
    n_pairs = np.bincount(pairs.text, minlength=len(lengths))
    bits = word_bits[pairs.first] + word_bits[pairs.second]
    medians = bits[np.lexsort([bits, pairs.text])][
        (lengths_to_offsets(n_pairs)[:-1] + (n_pairs - 1) // 2)[pairs.text]
    ]
    seeds = pairs.take(bits >= np.minimum(medians, threshold_bits))
    return seeds, np.bincount(seeds.text, minlength=len(lengths)) / np.maximum(
        n_pairs, 1
    )


def find_chain_starts(
    group: np.ndarray,
    word_idx: np.ndarray,
    diagonal: np.ndarray,
    gain: np.ndarray,
    min_gain: np.ndarray,
) -> np.ndarray:
    """Return indices of hits that start a chain reaching ``min_gain`` within their ``group``. Each word counts once."""
    hit = np.tile(np.arange(len(word_idx)), 2)
    band = np.concatenate(
        [diagonal // BAND * 2, (diagonal + BAND // 2) // BAND * 2 + 1]
    )
    order = np.lexsort([-gain[hit], word_idx[hit], band, group[hit]])
    order = order[run_starts(group[hit[order]], band[order], word_idx[hit[order]])]
    hit, band = hit[order], band[order]
    run_id = np.searchsorted(run_starts(group[hit], band), np.arange(len(hit)), "right")
    position = run_id * (word_idx.max(initial=0) + CHAIN_WORDS) + word_idx[hit]
    cum_gain = lengths_to_offsets(gain[hit])
    return np.unique(
        hit[
            cum_gain[np.searchsorted(position, position + CHAIN_WORDS)] - cum_gain[:-1]
            >= min_gain[hit]
        ]
    )
