"""Katz backoff model computations (Katz 1987) for the n-grams of a single shard.

A word ``w`` seen after context ``h`` has probability ``discounted count / total of h``. The mass freed by discounting
is redistributed to unseen words, in proportion to their probability after ``h`` without its first word::

    P(w | h) = weight(h) * P(w | shorter h)
    weight(h) = (freed mass / total) / (1 - sum of P(v | shorter h) over the words v seen after h)

The probabilities for any context therefore sum to exactly one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from citydesk.llm.batches import Record
from citydesk.llm.ngram_shards import pack_columns, unpack_columns
from citydesk.llm.word_ids import UNKNOWN

# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5
SHARDS_SCHEMA = (
    "shard long, contexts array<binary>, weights array<binary>, ngrams array<binary>"
)

# A key stores a context's index within its layer in the high bits and a word id in this many low bits.
_WORD_BITS = 38
# An odd multiplier spreads keys across the hash table while keeping distinct keys distinct.
_HASH_MULTIPLIER = 0x1E3779B97F4A7C15
_EMPTY_ARRAY = np.zeros(0, np.int64)


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Return Katz discount factors for counts 1 to ``k``, given the number of n-grams with each count 1 to ``k + 1``.

    A count is left undiscounted if the corpus is too small or too repetitive to give a factor between 0 and 1.
    """
    n = np.array(counts_of_counts, float)
    counts = np.arange(1, len(n))
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = len(n) * n[-1] / n[0]
        factors = ((counts + 1) * n[1:] / (counts * n[:-1]) - cutoff_ratio) / (
            1 - cutoff_ratio
        )
    return np.where((factors > 0) & (factors < 1), factors, 1.0).tolist()


def apply_discounts(counts: np.ndarray, discounts: Sequence[float]) -> np.ndarray:
    return counts * np.array([1.0, *discounts, 1.0]).take(counts, mode="clip")


def compute_backoff_weights(
    total: np.ndarray, freed_mass: np.ndarray, seen_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return normalizing totals and log backoff weights. ``seen_mass`` sums the seen words' lower-order probabilities.

    If discounting frees no mass for a context, one pseudocount is added so that no word has zero probability.
    """
    total = total + (freed_mass == 0)
    freed_mass = np.where(freed_mass == 0, 1.0, freed_mass)
    return total, np.log10(freed_mass / total / (1 - seen_mass))


@dataclass(frozen=True)
class Unigrams:
    """Unigram model that assigns the mass freed by discounting to ``UNKNOWN``.

    Word ids are ordered by descending count, so counts are run-length encoded: all ids from one entry of ``first_ids``
    up to the next share an entry of ``counts``. ``n`` tokens have fewer than ``sqrt(2 * n)`` distinct counts, which
    bounds the table size regardless of the vocabulary.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    @cached_property
    def n_tokens(self) -> int:
        return int(self.counts @ self.n_words)

    @cached_property
    def discounts(self) -> list[float]:
        return good_turing_discounts(
            [
                self.n_words[self.counts == count].sum()
                for count in range(1, MAX_DISCOUNTED_COUNT + 2)
            ]
        )

    def count(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's training count, or 0 for unknown words."""
        return np.append(0, self.counts)[
            np.searchsorted(self.first_ids, word_ids, side="right")
        ]

    @cached_property
    def _total_and_unknown(self) -> tuple[np.ndarray, np.ndarray]:
        return compute_backoff_weights(
            self.n_tokens,
            (self.counts - apply_discounts(self.counts, self.discounts)) @ self.n_words,
            0.0,
        )

    @property
    def totals(self) -> np.ndarray:
        """Total count of the empty context, the only context at this order."""
        return np.atleast_1d(self._total_and_unknown[0])

    def probability(self, word_ids: np.ndarray) -> np.ndarray:
        total, unknown_log_prob = self._total_and_unknown
        return np.where(
            word_ids == UNKNOWN,
            10**unknown_log_prob,
            apply_discounts(self.count(word_ids), self.discounts) / total,
        )


def encode_keys(context_indices: np.ndarray | int, word_ids: np.ndarray) -> np.ndarray:
    return context_indices << _WORD_BITS | word_ids


def decode_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> _WORD_BITS, keys & (2**_WORD_BITS - 1)


def pack_keyed(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Serialize ascending keys and their associated integer columns."""
    context_indices, word_ids = decode_keys(keys)
    return pack_columns([np.diff(context_indices, prepend=0), word_ids, *columns])


def unpack_keyed(packed: bytes) -> list[np.ndarray]:
    deltas, word_ids, *columns = unpack_columns(packed)
    return [encode_keys(deltas.cumsum(), word_ids), *columns]


def index_contexts(contexts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct keys and each context's index into them, for context suffixes of increasing length."""
    context_indices = 0
    for word_ids in contexts[::-1]:
        keys, context_indices = np.unique(
            encode_keys(context_indices, word_ids), return_inverse=True
        )
        yield keys, context_indices


def _lookup_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in the distinct ``keys``, or -1 if absent. Hash collisions are resolved recursively."""
    if not len(keys):
        return np.full(len(queries), -1)
    keys, queries, bits = (
        keys * _HASH_MULTIPLIER,
        queries * _HASH_MULTIPLIER,
        len(keys).bit_length() + 1,
    )
    key_slots, query_slots = (
        (hashes.view(np.uint64) >> (64 - bits)).view(np.int64)
        for hashes in (keys, queries)
    )
    table = np.full(2**bits, -1, np.int32)
    key_indices = np.arange(len(keys), dtype=np.int32)
    table[key_slots] = key_indices
    matches = table.take(query_slots).astype(np.intp)
    collided = np.flatnonzero(table.take(key_slots) != key_indices)
    unresolved = np.flatnonzero((keys.take(matches) != queries) & (matches >= 0))
    matches[unresolved] = np.append(collided, -1)[
        _lookup_indices(keys[collided], queries[unresolved])
    ]
    return matches


def _lookup_pairs(
    keys: np.ndarray, context_indices: np.ndarray | int, word_ids: np.ndarray
) -> np.ndarray:
    return _lookup_indices(keys, encode_keys(context_indices, word_ids))


class Layer(NamedTuple):
    """One n-gram order of a shard: ``contexts`` with their totals and log weights, and ``ngrams`` with their counts.

    A context key encodes the index of the context's suffix in the layer below and its first word. An n-gram key encodes
    the index of the n-gram's context and its last word.
    """

    contexts: np.ndarray
    totals: np.ndarray
    weights: np.ndarray
    ngrams: np.ndarray = _EMPTY_ARRAY
    counts: np.ndarray = _EMPTY_ARRAY

    @classmethod
    def weighed(
        cls,
        contexts: np.ndarray,
        sums: Sequence[np.ndarray],
        lower_order_totals: np.ndarray,
    ) -> Layer:
        """Build a layer with backoff weights from three per-context sums: counts, freed mass and lower-order counts."""
        total, freed_mass, lower_order_counts = sums
        totals, weights = compute_backoff_weights(
            total,
            freed_mass,
            lower_order_counts / lower_order_totals[decode_keys(contexts)[0]],
        )
        return cls(contexts, totals.astype(np.int64), weights)

    @classmethod
    def neutral(cls, contexts: np.ndarray) -> Layer:
        """Build a layer that leaves probabilities unchanged, for contexts that are weighted elsewhere."""
        return cls(contexts, np.ones_like(contexts), np.zeros(len(contexts)))


@dataclass(frozen=True)
class Shard:
    """A model shard with one layer per n-gram order, starting at bigrams."""

    layers: Sequence[Layer]

    @classmethod
    def read(cls, row: Record | None) -> Shard:
        """Deserialize a ``SHARDS_SCHEMA`` row, or return an empty shard if there is no row."""
        packed_layers = (
            zip(row["contexts"], row["weights"], row["ngrams"]) if row else ()
        )
        return cls(
            [
                Layer(*unpack_keyed(c), np.frombuffer(w, "<f8"), *unpack_keyed(n))
                for c, w, n in packed_layers
            ]
        )

    def as_row(self, shard_id: int, ngrams: list[bytes] | None = None) -> list:
        """Serialize the contexts to a ``SHARDS_SCHEMA`` row, with any ``ngrams`` already packed during counting."""
        contexts = [pack_keyed(layer.contexts, layer.totals) for layer in self.layers]
        weights = [layer.weights.astype("<f8").tobytes() for layer in self.layers]
        return [
            [shard_id],
            [contexts],
            [weights],
            [ngrams or [pack_keyed(_EMPTY_ARRAY, _EMPTY_ARRAY)] * len(self.layers)],
        ]

    def locate(self, contexts: np.ndarray) -> list[np.ndarray]:
        """Return each context's index in every layer, or -1 where it is absent."""
        indices_by_layer = [0]
        for layer, word_ids in zip(self.layers, contexts[::-1]):
            indices_by_layer.append(
                _lookup_pairs(layer.contexts, indices_by_layer[-1], word_ids)
            )
        return indices_by_layer[1:]

    def back_off(
        self,
        indices_by_layer: Sequence[np.ndarray],
        word_ids: np.ndarray,
        unigrams: Unigrams,
        discounts: Sequence[Sequence[float]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's highest matching n-gram order and its log discounted count at that order.

        At order 1, the value is the word's log probability instead. ``discounts`` has one entry per order, from 2 up.
        """
        if not indices_by_layer:
            return np.ones_like(word_ids), np.log10(unigrams.probability(word_ids))
        top = len(indices_by_layer) - 1
        ngram_indices = _lookup_pairs(
            self.layers[top].ngrams, indices_by_layer[top], word_ids
        )
        orders = np.full(len(word_ids), top + 2)
        unseen = np.flatnonzero(ngram_indices < 0)
        log_values = np.log10(
            np.append(apply_discounts(self.layers[top].counts, discounts[top]), 1)
        )[ngram_indices]
        lower_order_indices = [
            context_indices[unseen] for context_indices in indices_by_layer[:top]
        ]
        orders[unseen], log_values[unseen] = self.back_off(
            lower_order_indices, word_ids[unseen], unigrams, discounts
        )
        return orders, log_values

    def context_terms(
        self, indices_by_layer: Sequence[np.ndarray], orders: np.ndarray
    ) -> np.ndarray:
        """Return each word's summed log backoff weights minus the log total of the context it matched."""
        log_terms = np.zeros(len(orders))
        for order, (layer, context_indices) in enumerate(
            zip(self.layers, indices_by_layer), 2
        ):
            matched, backed_off = (
                np.flatnonzero(mask & (context_indices >= 0))
                for mask in (orders == order, orders < order)
            )
            log_terms[matched] -= np.log10(layer.totals)[context_indices[matched]]
            log_terms[backed_off] += layer.weights[context_indices[backed_off]]
        return log_terms
