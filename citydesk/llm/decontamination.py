"""Detect benchmark test items in training documents, including edited copies.

Documents are joined to items on the rare word pairs (seeds) from :mod:`citydesk.llm.seeds`. A chain of seed hits
identifies a candidate passage, which is verified by local alignment against the item (Smith and Waterman 1981). There
are therefore no false positives, and a copy is missed only if it retains little besides common words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.llm.batches import map_slices, lengths_to_offsets, ranges, sanitize_text
from citydesk.llm.seeds import (
    BAND,
    CHAIN_WORDS,
    EDIT,
    MATCH,
    WordPairs,
    find_chain_starts,
    choose_seeds,
    compute_word_surprisal,
)
from citydesk.llm.tables import (
    with_lookup_columns,
    skew_aware_join,
    stored,
    without,
    working_tables,
)
from citydesk.llm.words import Words
from citydesk.operators.membership import BloomFilter

# Broadcast threshold for item text. The seed index takes about ten times as much memory as the text.
BROADCAST_BYTES = 4 * 2**20

_OVERLAPS_SCHEMA = (
    "doc_id long, item_id long, score long, similarity double, start long, end long"
)


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds that determine whether a passage matches a benchmark item.

    An alignment must score as much as an exact match of ``min_share`` of the item, with a minimum of ``min_words``
    words (or the whole item if shorter) and a cap of ``enough_words``. Items shorter than ``phrase_words`` words occur
    by chance in any text, so they match only as a whole line; set it to 1 to match them anywhere.

    A word pair is a seed if its surprisal reaches ``rare_bits``. A passage is aligned once its seed gain reaches
    ``chain_share`` of the gain of the weakest valid match. Lowering either value improves recall but costs more.
    """

    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    phrase_words: int = 3
    rare_bits: float = 16
    chain_share: float = 0.5

    def required_score(self, item_length: int) -> float:
        return MATCH * min(
            item_length,
            self.enough_words,
            max(self.min_words, self.min_share * item_length),
        )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end positions in the passage.

    Each cell packs ``score * width + start``, so taking a maximum also propagates the start position. Gaps within a row
    are computed as a cumulative maximum, so only the loop over the item runs in Python and only one row is in memory.
    """
    width = len(passage) + 1
    initial_row = np.arange(width)
    gap_penalties = initial_row * EDIT * width
    row, best, end = initial_row, 0, 0
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * width, -EDIT * width)
        row = np.maximum(initial_row, row - EDIT * width)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        column = int(row.argmax())
        if row[column] // width > best // width:
            best, end = int(row[column]), column
    return *divmod(best, width), end


class _SeedIndex:
    """Inverted index from each seed to its positions in a set of benchmark items."""

    def __init__(
        self,
        item_ids: pa.Array,
        texts: pa.Array,
        rarity: np.ndarray,
        sensitivity: MatchThresholds,
    ):
        words = Words(texts)
        self.sensitivity = sensitivity
        self.item_ids = item_ids
        self.words = words.hashes
        self.offsets = words.offsets
        lengths = np.diff(words.offsets)
        min_scores = np.ceil(
            [sensitivity.required_score(length) for length in lengths]
        ).astype(np.int64)
        # Maximum span of a match in words: the item length plus as many insertions as the score threshold allows.
        self.reach = lengths + (MATCH * lengths - min_scores) // EDIT
        self.has_single_words = bool((lengths == 1).any())

        seeds, seed_share = choose_seeds(words, rarity, sensitivity.rare_bits)
        self.gain_needed = np.ceil(
            sensitivity.chain_share * seed_share * (min_scores - MATCH)
        ).astype(np.int64)
        seeds = seeds.take(np.argsort(seeds.hash))
        unique_hashes, counts = np.unique(seeds.hash, return_counts=True)
        self.seeds = pd.Index(unique_hashes)
        self.postings = lengths_to_offsets(counts)
        self.item = seeds.text
        self.place = seeds.first - words.offsets[seeds.text]
        self.gain = seeds.gain

    def _passages(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, item index and word span of the passage around each cluster of seed chains."""
        pairs = WordPairs.of(words, self.has_single_words)
        seed = self.seeds.get_indexer(pairs.hash)
        matched = np.flatnonzero(seed >= 0)
        hit, posting = ranges(
            self.postings[seed[matched]],
            self.postings[seed[matched] + 1] - self.postings[seed[matched]],
        )
        hits = pairs.take(matched[hit])
        item = self.item[posting]
        diagonal = hits.first - words.offsets[hits.text] - self.place[posting]
        gain = np.minimum(hits.gain, self.gain[posting])
        chains = find_chain_starts(
            item * len(words.offsets) + hits.text,
            hits.first,
            diagonal,
            gain,
            self.gain_needed[item],
        )

        chains = chains[np.lexsort([hits.first[chains], item[chains]])]
        text = hits.text[chains]
        item = item[chains]
        chain_start = hits.first[chains]
        start = np.maximum(chain_start - self.reach[item], words.offsets[text])
        end = np.minimum(
            chain_start + CHAIN_WORDS + self.reach[item], words.offsets[text + 1]
        )
        is_boundary = (
            (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] >= end[:-1])
        )
        for low, high in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(item)]
            if len(item)
            else []
        ):
            yield text[low], item[low], start[low], end[high - 1]

    def _copies(
        self, item: int, hashes: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the score, item length and word span of each match, searching windows a few times the maximum span."""
        item_words = self.words[self.offsets[item] : self.offsets[item + 1]]
        max_span = self.reach[item]
        min_score = self.sensitivity.required_score(len(item_words))
        pending = [(start, end, 4 * max_span)]
        while pending:
            start, end, window_size = pending.pop()
            window_end = min(end, start + window_size)
            score, match_start, match_end = align(item_words, hashes[start:window_end])
            if score < min_score:
                if window_end < end:
                    pending.append((window_end - max_span, end, window_size))
            elif window_end < min(end, start + match_end + max_span):
                # The match may extend past the window, so retry with a larger one.
                pending.append((start, end, window_size + max_span))
            else:
                yield score, len(item_words), start + match_start, start + match_end
                pending += [
                    (start, start + match_start, window_size),
                    (start + match_end, end, 4 * max_span),
                ]

    def overlaps(self, batch: pa.RecordBatch) -> list:
        words, matches = Words(batch["text"]), set()
        for text, item, start, end in self._passages(words):
            matches.update(
                (text, item, *match)
                for match in self._copies(item, words.hashes, start, end)
            )
        if any(length < self.sensitivity.phrase_words for *_, length, _, _ in matches):
            line_spans = set(zip(*words.lines()[1:3]))
            matches = {
                match
                for match in matches
                if match[-3] >= self.sensitivity.phrase_words
                or match[-2:] in line_spans
            }
        text, item, score, length, match_start, match_end = (
            np.array(sorted(matches), np.int64).reshape(-1, 6).T
        )
        ids = batch["doc_id"].take(text), self.item_ids.take(item)
        return [
            *ids,
            *map(
                pa.array,
                (
                    score,
                    score / (MATCH * length),
                    *words.extents(text, match_start, match_end),
                ),
            ),
        ]


def _search_by_broadcast(
    texts: DataFrame, items: DataFrame, rarity: np.ndarray, sensitivity: MatchThresholds
) -> DataFrame:
    item_columns = (column.combine_chunks() for column in items.toArrow().columns)
    index = texts.sparkSession.sparkContext.broadcast(
        _SeedIndex(*item_columns, rarity, sensitivity)
    )

    def align_passages(batch: pa.RecordBatch) -> list:
        return index.value.overlaps(batch)

    overlaps = stored(map_slices(texts, align_passages, _OVERLAPS_SCHEMA))
    index.destroy()
    return overlaps


def _search_by_shuffle_join(
    texts: DataFrame, items: DataFrame, rarity: np.ndarray, sensitivity: MatchThresholds
) -> DataFrame:
    """Shuffle join on seeds, aligning a document with an item only if a diagonal band of their hits has enough gain."""

    def build_index(batch: pa.RecordBatch) -> _SeedIndex:
        return _SeedIndex(batch["item_id"], batch["item_text"], rarity, sensitivity)

    def extract_seeds(batch: pa.RecordBatch) -> list:
        index = build_index(batch)
        pair_hashes = np.repeat(index.seeds.to_numpy(), np.diff(index.postings))
        return [
            pair_hashes,
            batch["item"].take(index.item),
            index.place,
            index.gain,
            index.gain_needed[index.item],
        ]

    def extract_word_pairs(batch: pa.RecordBatch) -> list:
        words = Words(batch["text"])
        pairs = WordPairs.of(words, with_single_words=True)
        return [
            pairs.hash,
            batch["doc_id"].take(pairs.text),
            pairs.first - words.offsets[pairs.text],
        ]

    def align_candidates(batch: pa.RecordBatch) -> list:
        item_keys = batch["item"].to_numpy()
        item_batches = (batch.filter(item_keys == key) for key in np.unique(item_keys))
        return list(
            map(
                pa.concat_arrays,
                zip(*[build_index(rows[:1]).overlaps(rows) for rows in item_batches]),
            )
        )

    with working_tables(texts.sparkSession) as materialize:
        items = materialize(
            items.withColumn("item", F.xxhash64("item_id", "item_text"))
        )
        schema = "pair long, item long, place long, gain long, needed long"
        seeds = materialize(
            map_slices(items, extract_seeds, schema, sized_by="item_text")
        )
        pairs = map_slices(
            texts, extract_word_pairs, "pair long, doc_id long, word long"
        )
        if bloom := BloomFilter.of(seeds.select("pair"), seeds.count()):
            pairs = bloom.divide(pairs)[0]
        hits = skew_aware_join(materialize(pairs), seeds, "pair").withColumn(
            "shift", F.explode(F.lit([0, BAND // 2]))
        )
        band = F.floor((F.col("word") - F.col("place") + F.col("shift")) / BAND)
        band_gains = hits.groupBy("doc_id", "item", "needed", "shift", band).agg(
            F.sum("gain").alias("gained")
        )
        candidates = materialize(
            band_gains.where("gained >= needed").select("doc_id", "item").distinct()
        )
        candidate_texts = skew_aware_join(
            texts, materialize(skew_aware_join(candidates, items, "item")), "doc_id"
        )
        return stored(map_slices(candidate_texts, align_candidates, _OVERLAPS_SCHEMA))


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    sensitivity: MatchThresholds = MatchThresholds(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per passage that matches an item in ``items``, a DataFrame of ``item_id`` and ``text``.

    The output columns are ``doc_id``, ``item_id``, the alignment ``score``, the normalized ``similarity`` (1 for an
    exact match of the whole item), and the passage's ``start`` and ``end`` in code points. Matching ignores case and
    punctuation. Items without words never match, items are deduplicated, and rows with a null ``doc_id`` are skipped.

    Items totalling at most ``broadcast_bytes`` are broadcast, so the documents are scanned twice and not shuffled.
    Larger item sets use a shuffle join, which gives the same result in three scans regardless of the number of items.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    items = items.select(
        F.col("item_id").cast("long"), sanitize_text().alias("item_text")
    ).distinct()
    n_bytes = items.agg(F.sum(F.octet_length("item_text") + 16)).first()[0] or 0
    search = (
        _search_by_broadcast if n_bytes <= broadcast_bytes else _search_by_shuffle_join
    )
    return search(texts, items, compute_word_surprisal(texts), sensitivity)


def with_contamination(
    docs: DataFrame, items: DataFrame, sensitivity: MatchThresholds = MatchThresholds()
) -> DataFrame:
    """Add ``contaminated``, the matched item count ``n_items``, and the best match's ``item_id`` and ``similarity``.

    Ties are broken by the smallest item id. Clean documents get a null ``item_id`` and a similarity of 0.
    """
    best_item_id = F.min(F.struct(-F.col("similarity"), "item_id"))["item_id"]
    summary = (
        find_overlaps(docs, items, sensitivity)
        .groupBy("doc_id")
        .agg(
            F.size(F.collect_set(F.struct("item_id"))).cast("long").alias("n_items"),
            best_item_id.alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )

    def build_columns(match: Column) -> dict[str, Column]:
        return {
            "contaminated": match.isNotNull(),
            "n_items": F.coalesce(match["n_items"], F.lit(0)),
            "item_id": match["item_id"],
            "similarity": F.coalesce(match["similarity"], F.lit(0.0)),
        }

    return with_lookup_columns(docs, F.col("doc_id"), stored(summary), build_columns)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, sensitivity: MatchThresholds = MatchThresholds()
) -> DataFrame:
    """Return the documents that match none of the benchmark items."""
    return without(
        docs,
        stored(find_overlaps(docs, items, sensitivity).select("doc_id").distinct()),
    )
