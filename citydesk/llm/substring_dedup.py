"""Removing long passages that an earlier document already holds.

*Paragraphs*, which are lines, are banded by MinHash. Colliding paragraphs are joined, their exact Jaccard similarity is
verified, and each component of similar paragraphs stays only in its first document. That finds edited copies.

Short paragraphs are joined with their neighbours into *runs* that are long enough, and these are treated alike. Bands
ignore line breaks, so a copy may be broken into lines differently. Among very short lines, runs begin and end only at
borders that the content chooses, so a word is banded a bounded number of times however short the lines are.

A passage that was pasted into the middle of a paragraph leaves no paragraph or run similar to another. So *windows* of
words that slide over the text are banded as well, by a single MinHash value, which neighbouring windows mostly share.
Windows that collide are then compared by the hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citydesk.llm.batches import (
    MAX_SLICE_BYTES,
    map_slices,
    lengths_to_offsets,
    ranges,
    run_starts,
    small_batches,
    slice_by_weight,
    make_text_udf,
    sanitize_text,
)
from citydesk.llm.buckets import get_class_representatives, holders
from citydesk.llm.minhash import MinHash, _intersection_sizes
from citydesk.llm.tables import (
    Materializer,
    with_lookup_columns,
    skew_aware_join,
    deduplicate_documents,
    stored,
    with_text_keys,
    working_tables,
)
from citydesk.llm.variants import VARIANT_BITS, find_multi_variant_bands
from citydesk.llm.windows import (
    SEGMENTS,
    banded_windows,
    colliding_segments,
    find_repeated_spans,
)
from citydesk.llm.words import Words, mix64
from citydesk.operators.lookup import broadcast_if_small

MIN_WORDS = 50
PARAGRAPH_SIMILARITY = MinHash(permutations=64)

_SHORT_LINE = 8
_EDGE_WORDS = 3
_WORDS_PER_BANDING = 2**16
_SKETCHES = """
    doc_id long, digest long, window_bands array<long>,
    paragraphs array<struct<node: long, start: long, end: long, is_run: boolean, bands: array<long>, weight: long>>"""


def _group_by_text(
    text: np.ndarray, values: pa.Array | np.ndarray, n_texts: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text, minlength=n_texts)), values
    )


def _paragraphs(words: Words) -> list[np.ndarray]:
    """The :meth:`Words.lines` that have words."""
    lines = words.lines()
    return [column[lines[2] > lines[1]] for column in lines]


def _build_paragraph_units(
    words: Words, text: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last paragraph of each of the units that runs are made of.

    A paragraph that is not short is a unit. A short one begins a unit if its hash is below that of all lines near it.
    """
    place = first + (text + 1) * _SHORT_LINE
    hashes = words.hash_of(first, last)
    claims = np.full(place.max(initial=0) + _SHORT_LINE, np.iinfo(np.uint64).max)
    claims[place] = hashes
    is_long = last - first >= _SHORT_LINE
    shifts = filter(None, range(1 - _SHORT_LINE, _SHORT_LINE))
    begins = (
        is_long
        | np.roll(is_long, 1)
        | np.all([hashes < claims[place + shift] for shift in shifts], axis=0)
    )
    begins[run_starts(text)] = True
    return np.flatnonzero(begins), np.flatnonzero(np.roll(begins, -1))


def _find_candidate_runs(
    text: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    min_words: int,
    ample_words: float,
) -> np.ndarray:
    """The first and last unit of the shortest runs of ``min_words`` words that start or end at each unit.

    A copy that lost words may need a unit more than its original, so runs also grow on to ``ample_words``.
    """
    lowest = np.searchsorted(text, text)
    highest = np.searchsorted(text, text, "right") - 1
    near, far = (np.searchsorted(last, first + n) for n in (min_words, ample_words))
    onward = ranges(near, np.maximum(np.minimum(far, highest) - near + 1, 0))
    near, far = (
        np.searchsorted(first, last - n, "right") - 1 for n in (min_words, ample_words)
    )
    far = np.maximum(far, lowest)
    backward = ranges(far, np.maximum(near - far + 1, 0))[::-1]
    head, tail = np.hstack([onward, backward])
    return np.stack(np.divmod(np.unique(head * len(text) + tail), len(text)))


def _paragraph_shingles(
    words: Words, n: int, first: np.ndarray, last: np.ndarray, counts: np.ndarray
) -> tuple:
    """The shingles of paragraphs that form runs of ``counts`` each, tied to their places, and the runs' offsets."""
    run, place = ranges(np.zeros_like(counts), counts)
    factors = mix64(((counts[run] << 32) + place).astype(np.uint64)) | 1
    shingles, offsets = words.shingles(n, first, last)
    return (
        shingles * np.repeat(factors, np.diff(offsets)),
        offsets[lengths_to_offsets(counts)],
    )


def _jaccard(shingles: np.ndarray, offsets: np.ndarray, sets: slice) -> np.ndarray:
    offsets = offsets[sets.start : sets.stop + 1]
    overlaps = _intersection_sizes(
        shingles[offsets[0] : offsets[-1]], offsets - offsets[0]
    )
    return overlaps / (
        np.add.outer(overlaps.diagonal(), overlaps.diagonal()) - overlaps
    )


class _RunSimilarity(MinHash):
    """Runs are similar if they reach the threshold when read through, or paragraph by paragraph.

    They must also begin and end alike, with most of their outermost words or half the words of their outermost
    paragraphs. So a copy does not take an unrelated line along, and runs that merely overlap are not chained.
    """

    def _readings(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        words = Words(texts)
        text, first, last, _, _ = _paragraphs(words)
        return [
            *super()._readings(texts),
            _paragraph_shingles(
                words, self.shingle_words, first, last, np.bincount(text)
            ),
        ]

    def _similar_pairs(
        self, rows: pa.Table, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Most groups are tiny, so many are cut into words and shingles at once.
        sizes = np.diff(
            lengths_to_offsets(pc.binary_length(rows["text"]).to_numpy())[offsets]
        )
        for span in slice_by_weight(sizes, MAX_SLICE_BYTES):
            bounds = offsets[span.start : span.stop + 1]
            yield from self._compare_groups(
                rows[bounds[0] : bounds[-1]], bounds - bounds[0]
            )

    def _compare_groups(
        self, rows: pa.Table, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        nodes = rows["node"].to_numpy()
        words = Words(rows["text"])
        text, first, last, _, _ = _paragraphs(words)
        counts = np.bincount(text)
        lows = words.offsets[:-1]
        highs = words.offsets[1:]
        read_through = words.shingles(self.shingle_words, lows, highs)
        by_paragraph = _paragraph_shingles(
            words, self.shingle_words, first, last, counts
        )
        steps = np.minimum(np.arange(_EDGE_WORDS)[:, None], highs - lows - 1)
        edges = [
            (words.hashes[outermost], words.shingles(1, first[edge], last[edge]))
            for outermost, edge in (
                (lows + steps, counts.cumsum() - counts),
                (highs - 1 - steps, counts.cumsum() - 1),
            )
        ]
        for group in starmap(slice, pairwise(offsets)):
            similar = np.triu(_jaccard(*read_through, group) >= self.threshold, 1)
            own = counts[group]
            if own.max() > 1:
                if (
                    alike := np.triu(~similar & (own[:, None] == own) & (own > 1), 1)
                ).any():
                    similar |= alike & (
                        _jaccard(*by_paragraph, group) >= self.threshold
                    )
                for outermost, paragraph_words in edges:
                    differs = (
                        2
                        * (outermost[:, group, None] == outermost[:, None, group]).sum(
                            axis=0
                        )
                        < _EDGE_WORDS
                    )
                    if (doubtful := similar & differs & (own[:, None] + own > 2)).any():
                        similar &= ~doubtful | (
                            _jaccard(*paragraph_words, group) >= 1 / 3
                        )
            left, right = np.nonzero(similar)
            yield nodes[group][left], nodes[group][right]


def _tag_band_variants(
    bands: np.ndarray, text: np.ndarray, node: np.ndarray, extents: tuple
) -> np.ndarray:
    """The bands, a row for each run, with their lowest bits replaced by a *variant* that says which runs have them.

    Runs that overlap share bands by their common words alone. They get one variant together, which an unchanged copy
    of that place gets too, so only a band with several variants is a reason to compare anything.
    """
    order = np.argsort((bands + text.view(np.uint64)[:, None]).ravel())
    band = bands.ravel()[order]
    run = order // bands.shape[1]
    starts = run_starts(band, text[run])
    group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(run)))
    overlap = np.maximum.reduceat(extents[0][run], starts) < np.minimum.reduceat(
        extents[1][run], starts
    )
    variant = mix64(
        band
        + np.where(overlap[group], np.add.reduceat(node[run], starts)[group], node[run])
    )
    tagged = np.empty_like(band)
    tagged[order] = band << VARIANT_BITS | variant % 2**VARIANT_BITS
    return tagged.view(np.int64)


def _sketch_batch(batch: pa.RecordBatch, min_words: int, similarity: MinHash) -> list:
    words = Words(batch["text"])
    text, _, _, band = banded_windows(words, min_words)
    changes = np.ones(len(band), bool)
    changes[1:] = (band[1:] != band[:-1]) | (text[1:] != text[:-1])
    window_bands = _group_by_text(text[changes], band[changes], len(batch))

    text, first, last, start, end = _paragraphs(words)
    heads, tails = _build_paragraph_units(words, text, first, last)
    runs = _find_candidate_runs(
        text[heads],
        first[heads],
        last[tails],
        min_words,
        min_words / similarity.threshold,
    )
    head = heads[runs[0]]
    tail = tails[runs[1]]
    n_bands = similarity.banding[0]
    text, first, last, node = (
        text[head],
        first[head],
        last[tail],
        words.hash_of(first[head], last[tail]),
    )

    spans = list(slice_by_weight(last - first, _WORDS_PER_BANDING)) or [slice(0)]
    banded = [
        similarity.bands(
            *words.shingles(similarity.shingle_words, first[span], last[span])
        )
        for span in spans
    ]
    bands = (
        np.concatenate([lists.flatten().to_numpy() for lists, _ in banded])
        .view(np.uint64)
        .reshape(-1, n_bands)
    )
    offsets = np.arange(len(node) + 1) * n_bands
    tagged = pa.ListArray.from_arrays(
        offsets, _tag_band_variants(bands, text, node, (first, last))
    )
    paragraphs = pa.StructArray.from_arrays(
        [
            node.view(np.int64),
            start[head],
            end[tail],
            tail > head,
            tagged,
            np.concatenate([w for _, w in banded]),
        ],
        ["node", "start", "end", "is_run", "bands", "weight"],
    )
    return [
        batch["doc_id"],
        batch["digest"],
        window_bands,
        _group_by_text(text, paragraphs, len(batch)),
    ]


def _join_texts(texts: DataFrame, wanted: DataFrame, keep: Materializer) -> DataFrame:
    """Add the ``text`` to rows that each name a document of their own by ``digest`` and ``doc_id``."""
    return texts.join(broadcast_if_small(keep(wanted)), ["digest", "doc_id"])


def _find_similar_paragraphs(
    texts: DataFrame, sketches: DataFrame, similarity: MinHash, keep: Materializer
) -> DataFrame:
    paragraphs = sketches.select("doc_id", "digest", F.inline("paragraphs"))

    def texts_of(wanted: DataFrame) -> DataFrame:
        place = F.min(F.struct("doc_id", "digest", "start", "end")).alias("place")
        colliding = skew_aware_join(paragraphs, keep(wanted), "node", "left_semi")
        places = colliding.groupBy("node").agg(place).select("node", "place.*")
        by_text = places.groupBy("digest", "doc_id").agg(
            F.collect_list(F.struct("node", "start", "end")).alias("all")
        )
        found = _join_texts(texts, by_text, keep).select("text", F.inline("all"))
        return found.selectExpr(
            "node", "substring(text, int(start) + 1, int(end - start)) AS text"
        )

    tagged = sketches.select(F.flatten("paragraphs.bands").alias("tagged"))
    n_runs = sketches.agg(F.sum(F.size("paragraphs.weight"))).first()[0] or 0
    varied = keep(find_multi_variant_bands(tagged, n_runs * similarity.banding[0]))
    postings = paragraphs.selectExpr("node", "weight", "explode(bands) AS tagged")
    postings = postings.select(
        "node", "weight", F.shiftright("tagged", VARIANT_BITS).alias("band")
    )
    colliding = keep(skew_aware_join(postings, varied, "band", "left_semi"))
    classes = _RunSimilarity(*astuple(similarity)).verified_classes(
        colliding, texts_of, keep
    )
    clusters = keep(
        get_class_representatives(
            keep(holders(paragraphs, F.col("node"))), classes, keep
        )
    )
    repeated = skew_aware_join(paragraphs, clusters, "node")
    return repeated.select(
        "digest", "start", "end", "is_run", F.col("root").alias("cluster"), "first_id"
    ).distinct()


def _passages(stretches: DataFrame, gap: int = 0) -> DataFrame:
    """Stretches at most ``gap`` code points apart that first occur in the same document, as one passage."""
    in_order = Window.partitionBy("digest", "first_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached + gap, F.lit(True))
    numbered = stretches.withColumn("opens", opens).withColumn(
        "passage", F.count_if("opens").over(in_order)
    )
    passages = numbered.groupBy("digest", "first_id", "passage").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("cluster").alias("cluster"),
    )
    return passages.drop("passage")


def _find_duplicate_windows(
    texts: DataFrame, sketches: DataFrame, min_words: int, keep: Materializer
) -> DataFrame:
    postings = sketches.select(
        "doc_id", "digest", F.explode("window_bands").alias("node")
    )
    collisions = keep(
        holders(postings, F.col("node")).filter("first_id < last_id").select("node")
    )
    suspects = (
        skew_aware_join(postings, collisions, "node", "left_semi")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("doc_id").alias("last_id"),
            F.collect_set("node").alias("bands"),
        )
    )
    segments = keep(
        map_slices(
            _join_texts(texts, suspects, keep),
            partial(colliding_segments, n=min_words),
            SEGMENTS,
        )
    )
    return _passages(find_repeated_spans(segments, keep))


def with_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: MinHash = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Add ``repeats``: the stretches of at least ``min_words`` words that another document holds too, in order.

    Each has a ``start`` and an ``end`` in code points, a ``kind`` (``paragraph``, ``run`` or ``window``), the
    ``cluster`` of its copies, and ``first_id``, the smallest id among the documents that hold one. Stretches may
    overlap. What repeats only inside one document is not listed, and a row without an id has no repeats. The work on a
    text grows with its length alone, also where it is a list of single words.
    """
    named, name = with_text_keys(docs)
    texts = named.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        F.col(name).alias("digest"),
        sanitize_text().alias("text"),
    )
    with small_batches(docs.sparkSession), working_tables(docs.sparkSession) as keep:
        sketches = keep(
            map_slices(
                texts,
                partial(_sketch_batch, min_words=min_words, similarity=similarity),
                _SKETCHES,
            )
        )
        # A text is fetched by its id, and every repeat of its row would be compared in the same task.
        texts = deduplicate_documents(
            texts,
            keep(
                sketches.groupBy("doc_id").count().filter("count > 1").select("doc_id")
            ),
        )
        with working_tables(docs.sparkSession) as keep_briefly:
            paragraphs = keep(
                _find_similar_paragraphs(texts, sketches, similarity, keep_briefly)
            )
        windows = _find_duplicate_windows(texts, sketches, min_words, keep).withColumn(
            "kind", F.lit("window")
        )
        runs = _passages(paragraphs.filter("is_run"), gap=1).withColumn(
            "kind", F.lit("run")
        )
        singles = (
            paragraphs.filter("NOT is_run")
            .drop("is_run")
            .withColumn("kind", F.lit("paragraph"))
        )
        found = singles.unionByName(runs).unionByName(windows)
        repeat = F.struct("start", "end", "kind", "cluster", "first_id")
        repeats = stored(
            found.groupBy("digest").agg(
                F.sort_array(F.collect_list(repeat)).alias("repeats")
            )
        )

    def columns(match: Column) -> dict[str, Column]:
        return {
            "repeats": F.coalesce(
                F.when(F.col("doc_id").isNotNull(), match["repeats"]), F.array()
            )
        }

    return with_lookup_columns(named, F.col(name), repeats, columns).drop(name)


def _cut_out(texts: pa.Array, removals: pa.Array) -> list[str]:
    kept = []
    for text, spans in zip(texts.to_pylist(), removals.to_pylist()):
        pieces, position = [], 0
        for span in spans:
            pieces.append(text[position : span["start"]])
            whole_lines = text[span["start"] - 1 : span["start"]] in (
                "",
                "\n",
            ) and text.startswith("\n", span["end"])
            position = max(position, span["end"] + whole_lines)
        kept.append("".join(pieces) + text[position:])
    return kept


def drop_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: MinHash = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Cut from ``text`` what an earlier document holds, with the line break if it filled its lines.

    Adds the ``repeats`` of :func:`with_repeats`, placed in the original text, and ``removed_chars``. A document that
    loses everything stays, with an empty text.
    """
    removals = F.filter("repeats", lambda repeat: repeat["first_id"] < F.col("doc_id"))
    # A Python function gets every row, whatever condition surrounds it, so texts that stay whole are left out here.
    is_cut = F.size(removals) > 0
    cut = make_text_udf(_cut_out, "string")(F.when(is_cut, F.col("text")), removals)
    kept = F.when(is_cut, cut).otherwise(sanitize_text())
    removed = (F.length(sanitize_text()) - F.length(kept)).cast("long")
    return with_repeats(docs, min_words, similarity).withColumns(
        {"removed_chars": removed, "text": kept}
    )
