"""MinHash document signatures (Broder 1997) and near-duplicate clustering by Jaccard similarity.

A signature holds the minimum hash of a text's word shingles under each of many universal hash functions. Signatures are
split into LSH bands, texts that share a band become candidates, and each candidate pair is verified with the exact
Jaccard similarity of its shingle sets. There are no false positives, and ``recall`` bounds the false negative rate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.llm.batches import (
    binary_array,
    map_slices,
    run_starts,
    make_text_udf,
    sanitize_text,
)
from citydesk.llm.buckets import (
    class_id,
    classes_within_buckets,
    get_class_representatives,
    holders,
)
from citydesk.llm.tables import (
    Materializer,
    with_lookup_columns,
    skew_aware_join,
    stored,
    with_text_keys,
    working_tables,
)
from citydesk.llm.words import Words, mix64

_SHINGLES_PER_WEIGHT = 2000
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH near-duplicate detection with a configurable similarity threshold and recall.

    Texts are similar if the Jaccard similarity of their sets of ``shingle_words``-word shingles reaches ``threshold``.
    A pair exactly at the threshold shares a band with probability at least ``recall``, and the probability increases
    with similarity. Each task compares about ``part_size`` texts of typical length against the same number of others.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 128
    recall: float = 0.999
    part_size: int = 512

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The number of bands and rows per band, using the longest (most selective) bands that meet ``recall``."""
        for rows in range(self.permutations, 0, -1):
            for bands in range(1, self.permutations // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.permutations} permutations cannot reach a recall of {self.recall}."
        )

    def _minima(
        self, shingles: np.ndarray, offsets: np.ndarray, count: int
    ) -> np.ndarray:
        """Compute the first ``count`` signature rows using multiply-shift hashing (Dietzfelbinger et al. 1997)."""
        min_hashes = np.empty((count, len(offsets) - 1), np.uint64)
        permuted = np.empty_like(shingles)
        for row, multiplier in zip(
            min_hashes, mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1
        ):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), offsets[:-1], out=row
            )
        return min_hashes >> 32

    def _text_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        return words.shingles(self.shingle_words, words.offsets[:-1], words.offsets[1:])

    def signature(self, text: str | Column = "text") -> Column:
        """Return the MinHash signature, four bytes per permutation. Texts with the same words have equal signatures."""

        def compute_signatures(texts: pa.Array) -> pa.Array:
            values = (
                self._minima(*self._text_shingles(texts), self.permutations)
                .T.astype("<u4")
                .ravel()
            )
            return binary_array(values, np.arange(len(texts) + 1) * self.permutations)

        return make_text_udf(compute_signatures, "binary")(text)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of matching values in two signatures."""
        starts = F.sequence(F.lit(1), F.lit(4 * self.permutations), F.lit(4))
        matches = F.filter(
            starts,
            lambda start: F.substring(left, start, 4) == F.substring(right, start, 4),
        )
        return F.size(matches) / self.permutations

    def bands(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each shingle set's band hashes and a weight that grows with the memory needed to compare it."""
        n_bands, n_rows = self.banding
        hashes = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))[:, None]
        for values in np.split(
            self._minima(shingles, offsets, n_bands * n_rows), n_rows
        ):
            hashes = mix64(hashes + values)
        band_hashes = pa.ListArray.from_arrays(
            np.arange(len(offsets)) * n_bands, hashes.T.ravel().view(np.int64)
        )
        return band_hashes, 1 + np.diff(offsets) // _SHINGLES_PER_WEIGHT

    def _similar_pairs(
        self, rows: pa.Table, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        nodes = rows["node"].to_numpy()
        texts = rows["text"]
        for start, end in pairwise(offsets):
            intersections = _intersection_sizes(*self._text_shingles(texts[start:end]))
            unions = (
                np.add.outer(intersections.diagonal(), intersections.diagonal())
                - intersections
            )
            left, right = np.nonzero(
                np.triu(intersections / unions >= self.threshold, 1)
            )
            yield nodes[start + left], nodes[start + right]

    def _readings(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return every shingling variant under which two texts could reach the threshold."""
        return [self._text_shingles(texts)]

    def _list_shingles(self, batch: pa.RecordBatch) -> list:
        distinct_shingles = []
        for variant_id, (shingles, offsets) in enumerate(self._readings(batch["text"])):
            text_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
            sorted_shingles = shingles[np.lexsort([shingles, text_idx])].view(np.int64)
            columns = np.stack(
                [text_idx, np.full_like(text_idx, variant_id), sorted_shingles]
            )
            distinct_shingles.append(columns[:, run_starts(*columns)])
        text_idx, variant_ids, shingle_hashes = map(
            np.ascontiguousarray, np.hstack(distinct_shingles)
        )
        return [
            batch["node"].take(text_idx),
            batch["root"].take(text_idx),
            variant_ids,
            shingle_hashes,
        ]

    def _loners(
        self, nodes: DataFrame, texts: DataFrame, keep: Materializer
    ) -> DataFrame:
        """Return the nodes whose rarest shingles occur in no other class (prefix filtering, Xiao et al. 2008).

        At a Jaccard similarity of ``t``, the smaller of two sets shares at least ``2t / (1 + t)`` of its shingles.
        """
        schema = "node long, root long, reading long, shingle long"
        node_shingles = keep(
            map_slices(
                skew_aware_join(texts, nodes, "node"), self._list_shingles, schema
            )
        )
        shingle_flags = node_shingles.groupBy("shingle").agg(
            (F.min("root") < F.max("root")).alias("is_shared")
        )
        flagged = skew_aware_join(
            node_shingles, keep(shingle_flags.filter("is_shared")), "shingle", "left"
        )
        is_candidate = F.count("is_shared") >= F.floor(
            F.count("*") * 2 * self.threshold / (1 + self.threshold)
        )
        variants = flagged.groupBy("node", "reading").agg(
            is_candidate.alias("may_link")
        )
        return (
            variants.groupBy("node")
            .agg(F.bool_or("may_link").alias("any"))
            .filter(~F.col("any"))
            .select("node")
        )

    def verified_classes(
        self,
        postings: DataFrame,
        fetch_texts: Callable[[DataFrame], DataFrame],
        keep: Materializer,
    ) -> DataFrame:
        """Return ``node`` and ``root`` for the connected components of similar texts.

        ``postings`` has one row per ``node`` and ``band``, with the node's ``weight``. ``fetch_texts`` takes a table of
        nodes and returns one row per node with its ``text``. Only texts with a band collision are fetched or shuffled.
        """
        node_ranges = postings.groupBy("band").agg(
            F.min("node").alias("bucket"), F.max("node").alias("last")
        )
        collisions = keep(node_ranges.filter("bucket < last").drop("last"))
        # Bands with the same minimum node share a bucket, so near-duplicates are compared once, not once per band.
        members = keep(
            skew_aware_join(postings, collisions, "band").drop("band").distinct()
        )
        texts = keep(fetch_texts(members.select("node").distinct()))
        find_prunable_nodes = partial(self._loners, texts=texts, keep=keep)
        return classes_within_buckets(
            members,
            self._similar_pairs,
            self.part_size,
            keep,
            texts,
            find_prunable_nodes,
        )

    def with_classes(self, docs: DataFrame) -> DataFrame:
        """Add ``class_id``, the smallest ``doc_id`` in each connected component of similar documents.

        A text shorter than one shingle only matches texts with the same words, and all texts without words form one
        class. Rows with a null id are not assigned a class.
        """

        def compute_bands(batch: pa.RecordBatch) -> list:
            return [
                batch["doc_id"],
                batch["node"],
                *self.bands(*self._text_shingles(batch["text"])),
            ]

        keyed_docs, key_col = with_text_keys(docs)
        texts = keyed_docs.filter("doc_id IS NOT NULL").select(
            F.col("doc_id").cast("long"),
            F.col(key_col).alias("node"),
            sanitize_text().alias("text"),
        )
        with working_tables(docs.sparkSession) as keep:
            banded = keep(
                map_slices(
                    texts,
                    compute_bands,
                    "doc_id long, node long, bands array<long>, weight long",
                )
            )
            nodes = keep(holders(banded, F.col("node")))

            def fetch_texts(candidates: DataFrame) -> DataFrame:
                matched = skew_aware_join(texts, keep(candidates), "node", "left_semi")
                return matched.select("node", "text").dropDuplicates(["node"])

            classes = self.verified_classes(
                banded.selectExpr("node", "weight", "explode(bands) band"),
                fetch_texts,
                keep,
            )
            groups = stored(
                get_class_representatives(nodes, classes, keep).drop("root")
            )
        return with_lookup_columns(
            keyed_docs,
            F.col(key_col),
            groups,
            lambda group: {"class_id": class_id(group)},
        ).drop(key_col)


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise shingle set intersection sizes by multiplying incidence matrices. The diagonal has set sizes."""
    n_sets = len(offsets) - 1
    column = np.unique(shingles, return_inverse=True)[1]
    entries = np.sort(column * n_sets + np.repeat(np.arange(n_sets), np.diff(offsets)))
    column, row = np.divmod(
        entries[np.append(True, entries[1:] != entries[:-1])], n_sets
    )
    sizes = np.bincount(row)

    # Skip shingles that occur in only one set, since they cannot contribute to an intersection.
    is_shared = np.bincount(column) > 1
    row = row[is_shared[column]]
    column = (np.cumsum(is_shared) - 1)[column[is_shared[column]]]
    intersections = np.zeros((n_sets, n_sets))
    chunk_width = math.ceil(_MATRIX_CELLS / n_sets)
    for start in range(0, is_shared.sum(), chunk_width):
        chunk = slice(*np.searchsorted(column, [start, start + chunk_width]))
        incidence = np.zeros((n_sets, column[chunk][-1] - start + 1), np.float32)
        incidence[row[chunk], column[chunk] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections
