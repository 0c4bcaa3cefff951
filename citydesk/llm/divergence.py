"""Measure vocabulary divergence between the sources of each language and find each source's distinctive terms.

Each source in a language is represented as a column of term weights. Sorting the vocabulary by term counts makes equal
weights adjacent (Lemire and Kaser 2011), so the columns are run-length encoded and compared run by run.

The vocabulary is partitioned into blocks and the sources into panels. Each task compares two panels over one block, so
task size stays bounded regardless of source size, vocabulary size or the number of sources.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.llm import run_lengths
from citydesk.llm.batches import (
    Record,
    arrow_schema,
    map_large_rows,
    map_slices,
    iter_records,
    run_starts,
    sanitize_text,
)
from citydesk.llm.tables import stored, working_tables
from citydesk.llm.terms import SLAB_BYTES, split_terms
from citydesk.operators.lookup import broadcast_if_small, look_up
from citydesk.operators.ranking import place, rank_rows

MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 10**9
N_TERMS = 50
TERMS_PER_BLOCK = 2**14
SOURCES_PER_PANEL = 32

# Number of largest sources whose term counts are used to sort the vocabulary.
_LEADING_SOURCES = 16
_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
_GROUP_KEYS = ["lang", "source"]
_BATCH_COUNTS_SCHEMA = "lang string, term string, n_docs long, counts array<struct<source: string, n: long>>"
_ENCODED_COLUMNS_SCHEMA = "lang string, source string, number long, n_sources long, block long, ends array<long>, values array<long>"
_DISTANCES_SCHEMA = "lang string, source string, other string, distance long"


def _count_batch_terms(batch: pa.RecordBatch) -> list:
    """Pre-aggregate a batch to one row per language and term, with its document frequency and per-source counts."""
    batch = batch.sort_by([(column, "ascending") for column in _GROUP_KEYS])
    lang_codes, source_codes = (
        batch[column].dictionary_encode().indices.to_numpy() for column in _GROUP_KEYS
    )
    terms = split_terms(batch["text"], _NON_LETTER_BYTES)
    postings, counts = np.unique(
        terms.code * len(batch) + terms.text, return_counts=True
    )
    term_codes, doc_idx = np.divmod(postings, len(batch))
    lang_starts = run_starts(term_codes, lang_codes[doc_idx])
    source_starts = run_starts(term_codes, lang_codes[doc_idx], source_codes[doc_idx])
    source_counts = [
        batch["source"].take(doc_idx[source_starts]),
        np.add.reduceat(counts, source_starts),
    ]
    offsets = np.append(np.searchsorted(source_starts, lang_starts), len(source_starts))
    return [
        batch["lang"].take(doc_idx[lang_starts]),
        terms.distinct.take(term_codes[lang_starts]),
        np.diff(lang_starts, append=len(term_codes)),
        pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(source_counts, ["source", "n"])
        ),
    ]


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    with working_tables(texts.sparkSession, compression="zstd") as materialize:
        batch_counts = materialize(
            map_slices(
                texts, _count_batch_terms, _BATCH_COUNTS_SCHEMA, slice_bytes=SLAB_BYTES
            )
        )
        doc_frequencies = batch_counts.groupBy("lang", "term").agg(
            F.sum("n_docs").alias("n_docs")
        )
        frequent_terms = materialize(
            doc_frequencies.filter(F.col("n_docs") >= min_documents).drop("n_docs")
        )
        source_counts = batch_counts.join(
            broadcast_if_small(frequent_terms), ["lang", "term"]
        ).select("lang", "term", F.inline("counts"))
        return stored(
            source_counts.groupBy(*_GROUP_KEYS, "term").agg(F.sum("n").alias("n"))
        )


def _index_sources(texts: DataFrame, counts: DataFrame) -> DataFrame:
    source_counts = texts.select(*_GROUP_KEYS, F.lit(0).alias("n")).union(
        counts.select(*_GROUP_KEYS, "n")
    )
    source_totals = stored(
        source_counts.groupBy(_GROUP_KEYS).agg(F.sum("n").alias("source_total"))
    )
    ranked = rank_rows(
        source_totals,
        [F.desc("source_total"), "source"],
        ["lang"],
        source_totals.count(),
    )
    return stored(
        ranked.selectExpr(
            *source_totals.columns, "position - 1 AS number", "group_size AS n_sources"
        )
    )


def _ordered_vocabulary(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """Sort the vocabulary to cluster terms by approximate frequency, then by matching per-source counts."""
    top_source_count = F.when(
        F.col("number") < _LEADING_SOURCES, F.struct("number", "n")
    )
    terms = (
        look_up(counts, sources, _GROUP_KEYS)
        .groupBy("lang", "term")
        .agg(
            F.sum("n").alias("term_total"),
            F.min("number").alias("first_source"),
            F.floor(F.log2(F.sum("n"))).alias("magnitude"),
            F.sort_array(F.collect_list(top_source_count)).alias("leading_counts"),
            F.bit_xor(F.xxhash64("number", "n")).alias("all_counts"),
        )
    )
    ranked = rank_rows(
        terms,
        ["first_source", "magnitude", "leading_counts", "all_counts", "term"],
        ["lang"],
    )
    return stored(
        ranked.selectExpr("lang", "term", "term_total", "position - 1 AS place")
    )


def _encode_column(row: Record) -> list:
    order = np.argsort(row["places"])
    runs = run_lengths.encode(
        row["places"][order], row["weights"][order], row["filler"], row["length"]
    )
    return [
        *([row[column]] for column in (*_GROUP_KEYS, "number", "n_sources", "block")),
        [runs.ends],
        [runs.values],
    ]


def _compare_panels(panel_pair: pa.Table) -> list:
    """Compute the distance over one vocabulary block for each source pair assigned to this pair of panels."""
    records = list(iter_records(panel_pair))
    results = []
    for record in records:
        later_records = [
            other for other in records if other["number"] > record["number"]
        ]
        if others := [
            other for other in later_records if other["panel"] == record["partner"]
        ]:
            column, *other_columns = (
                run_lengths.RunLengthArray(row["ends"], row["values"])
                for row in (record, *others)
            )
            distances = zip(
                others, run_lengths.distances(column, other_columns).tolist()
            )
            results += [
                (record["lang"], record["source"], other["source"], distance)
                for other, distance in distances
            ]
    return [[row[index] for row in results] for index in range(4)]


@dataclass(frozen=True)
class SourceProfiles:
    """Materialized term ``counts`` per language and source, with the ``sources`` and each language's ``vocabulary``.

    A term's *weight* is its smoothed relative frequency as an integer: ``1 + floor(SCALE * (count + smoothing)
    / (all counts + smoothing * terms))``. All arithmetic is exact, so results do not depend on summation order.
    """

    counts: DataFrame
    sources: DataFrame
    vocabulary: DataFrame
    smoothing: int = SMOOTHING

    @classmethod
    def count(
        cls,
        docs: DataFrame,
        min_documents: int = MIN_DOCUMENTS,
        smoothing: int = SMOOTHING,
    ) -> SourceProfiles:
        """Count the terms in a DataFrame of ``lang``, ``source`` and ``text``, treating nulls as empty strings.

        A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Each language retains the
        terms that occur in at least ``min_documents`` of its rows. Every row counts as a document, including
        duplicates; other columns are ignored. Sources with no retained terms are still included, and empty input
        produces empty reports.
        """
        if smoothing < 1:
            raise ValueError(
                "Without smoothing, a source that has no terms has no weights."
            )
        texts = docs.select(
            *[
                sanitize_text(F.col(column).cast("string")).alias(column)
                for column in (*_GROUP_KEYS, "text")
            ]
        )
        counts = _count_frequent_terms(texts, min_documents)
        sources = _index_sources(texts, counts)
        vocabulary = _ordered_vocabulary(counts, sources)
        lang_totals = vocabulary.groupBy("lang").agg(
            F.count("*").alias("n_terms"), F.sum("term_total").alias("lang_total")
        )
        return cls(
            counts,
            stored(sources.join(lang_totals, "lang", "left").fillna(0)),
            vocabulary,
            smoothing,
        )

    def _weight(self, count_expr: str, total_expr: str) -> Column:
        scaled = f"cast({count_expr} + {self.smoothing} AS decimal(20,0)) * {SCALE}"
        return F.expr(
            f"1 + ({scaled}) DIV greatest({total_expr} + {self.smoothing} * n_terms, 1)"
        )

    def _weighted_counts(self) -> DataFrame:
        enriched_counts = look_up(
            look_up(self.counts, self.sources, _GROUP_KEYS),
            self.vocabulary,
            ["lang", "term"],
        )
        return enriched_counts.withColumn("weight", self._weight("n", "source_total"))

    def columns(self, terms_per_block: int = TERMS_PER_BLOCK) -> DataFrame:
        """Return each source's weights per vocabulary ``block``, run-length encoded as ``ends`` and ``values``."""
        block = F.expr(f"place DIV {terms_per_block}").alias("block")
        nonempty_blocks = (
            self._weighted_counts()
            .groupBy(*_GROUP_KEYS, block)
            .agg(
                F.collect_list(
                    F.struct(
                        (F.col("place") % terms_per_block).alias("place"), "weight"
                    )
                ).alias("entries")
            )
        )
        all_blocks = F.expr(
            f"explode(sequence(0, greatest(n_terms - 1, 0) DIV {terms_per_block}))"
        )
        sparse_blocks = self.sources.withColumn("block", all_blocks).join(
            nonempty_blocks, [*_GROUP_KEYS, "block"], "left"
        )
        entries = F.coalesce("entries", F.array())
        encoder_inputs = {
            "places": entries["place"],
            "weights": entries["weight"],
            "filler": self._weight("0", "source_total"),
            "length": F.least(
                F.col("n_terms") - F.col("block") * terms_per_block,
                F.lit(terms_per_block),
            ),
        }
        return map_large_rows(
            sparse_blocks.withColumns(encoder_inputs).drop("entries"),
            _encode_column,
            _ENCODED_COLUMNS_SCHEMA,
        )

    def distances(
        self,
        terms_per_block: int = TERMS_PER_BLOCK,
        sources_per_panel: int = SOURCES_PER_PANEL,
    ) -> DataFrame:
        """Return the ``distance`` and ``rank`` of every ``other`` source for each ``lang`` and ``source``.

        The distance is the L1 distance between the two sources' weights, from 0 to about twice ``SCALE``. The farthest
        source has rank 1, and ties are broken by name in ascending order.
        """
        panel_columns = {
            "panel": F.expr(f"number DIV {sources_per_panel}"),
            "partner": F.expr(
                f"explode(sequence(0, (n_sources - 1) DIV {sources_per_panel}))"
            ),
        }
        pair_keys = {
            "low": F.least("panel", "partner"),
            "high": F.greatest("panel", "partner"),
        }
        panel_pairs = (
            self.columns(terms_per_block)
            .withColumns(panel_columns)
            .withColumns(pair_keys)
            .groupBy("lang", "block", *pair_keys)
        )
        result_schema = arrow_schema(_DISTANCES_SCHEMA)

        def compute_block_distances(panel_pair: pa.Table) -> pa.Table:
            return pa.table(_compare_panels(panel_pair), schema=result_schema)

        source_pairs = panel_pairs.applyInArrow(
            compute_block_distances, _DISTANCES_SCHEMA
        ).groupBy(*_GROUP_KEYS, "other")
        symmetric_distances = source_pairs.agg(
            F.sum("distance").alias("distance")
        ).selectExpr(
            "lang",
            "stack(2, source, other, other, source) AS (source, other)",
            "distance",
        )
        return symmetric_distances.withColumn(
            "rank", place(F.desc("distance"), "other", within=_GROUP_KEYS)
        )

    def distinctive_terms(self, n_terms: int = N_TERMS) -> DataFrame:
        """Return the top terms used by each ``lang`` and ``source``, by ``excess`` over their language-wide weight.

        The largest excess has ``rank`` 1, and ties are broken by ``term`` in ascending order.
        """
        excess = F.col("weight") - self._weight("term_total", "lang_total")
        overrepresented = (
            self._weighted_counts()
            .select(*_GROUP_KEYS, "term", excess.alias("excess"))
            .filter("excess > 0")
        )
        ranked = overrepresented.withColumn(
            "rank", place(F.desc("excess"), "term", within=_GROUP_KEYS)
        )
        return ranked.filter(F.col("rank") <= n_terms)
