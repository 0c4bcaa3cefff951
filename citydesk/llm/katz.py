"""Score documents with a Katz backoff model of word n-grams, which may be as large as the corpus itself.

N-grams are not pruned. The model is a partitioned table of shards, so tokens are shuffled to their shard instead of the
model being broadcast. Each shard holds every order, so backoff to an observed n-gram happens locally. Partial shards
(those with negative IDs) hold only part of a context's n-grams, so their tokens need a second lookup in the
``contexts`` table for the context's total count or backoff weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.llm import word_ids
from citydesk.llm.backoff import SHARDS_SCHEMA, Layer, Shard, Unigrams
from citydesk.llm.batches import (
    Record,
    arrow_schema,
    map_large_rows,
    lengths_to_offsets,
    iter_records,
    run_starts,
)
from citydesk.llm.ngram_shards import (
    BUNDLES,
    ShardRouter,
    Sharding,
    bundle,
    unpack_bundles,
    query_shards,
)
from citydesk.llm.tables import LARGE_ROWS, Materializer, stored, working_tables
from citydesk.sources.store import Store

BASE_SMOOTHING = 0.1

# Log probabilities are summed as fixed-point integers so that scores do not depend on summation order.
_FIXED_POINT_SCALE = 2**36
# Number of documents per block when aggregating partial scores across shards.
_ROWS_PER_BLOCK = 2**13
_RESULTS_SCHEMA = f"is_final boolean, {BUNDLES}"
_BUNDLE_SCHEMA = pa.schema(
    {"shard": pa.int64(), "n_rows": pa.int64(), "rows": pa.binary()}
)


def _read_columns(model_store: Store, name: str, *columns: str) -> list[np.ndarray]:
    table = model_store.read(name).toArrow().sort_by(columns[0])
    return [table[column].to_numpy() for column in columns]


def read_unigrams(model_store: Store) -> Unigrams:
    return Unigrams(
        *_read_columns(model_store, "count_classes", "first_id", "count", "n_words")
    )


def read_router(model_store: Store, sharding: Sharding) -> ShardRouter:
    return ShardRouter(
        sharding, *_read_columns(model_store, "hot_endings", "key", "count")
    )


def read_pivots(model_store: Store, unigrams: Unigrams) -> Layer:
    pivots, *sums = _read_columns(
        model_store, "frequent_pivots", "pivot", "total", "freed", "shorter"
    )
    return Layer.weighed(pivots, sums, unigrams.totals)


def _build_result_table(is_final: bool, bundles: list, schema: pa.Schema) -> pa.Table:
    return pa.table([[is_final] * len(bundles[0]), *bundles], schema=schema)


def _sum_log_probs_by_document(rows: np.ndarray, log_probs: np.ndarray) -> list:
    starts = run_starts(rows)
    scaled_sums = np.add.reduceat(
        np.rint(log_probs * _FIXED_POINT_SCALE).astype(np.int64), starts
    )
    return bundle([rows[starts], scaled_sums], rows[starts] // _ROWS_PER_BLOCK)


def _block_totals(
    batches: Iterator[pa.RecordBatch], split_fn: Callable[..., Sequence[np.ndarray]]
) -> list[np.ndarray]:
    """Sum one block's scores by row. ``split_fn`` maps a bundle's value columns to integer and fractional parts."""
    n_parts, int_sums, frac_sums = np.zeros((3, _ROWS_PER_BLOCK), np.int64)
    for batch in batches:
        rows, *value_columns = unpack_bundles(batch)
        for totals, values in zip(
            (n_parts, int_sums, frac_sums), (1, *split_fn(*value_columns))
        ):
            np.add.at(totals, rows % _ROWS_PER_BLOCK, values)
    offsets = np.flatnonzero(n_parts)
    return [
        batch["shard"][0].as_py() * _ROWS_PER_BLOCK + offsets,
        int_sums[offsets],
        frac_sums[offsets],
    ]


def _sum_shard_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = _block_totals(
        batches, lambda scaled_sums: np.divmod(scaled_sums, _FIXED_POINT_SCALE)
    )
    yield pa.record_batch(
        bundle(totals, totals[0] // _ROWS_PER_BLOCK), schema=_BUNDLE_SCHEMA
    )


def _sum_pass_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, int_sums, frac_sums = _block_totals(batches, lambda *parts: parts)
    yield pa.record_batch(
        {"row": rows, "score": int_sums + frac_sums / _FIXED_POINT_SCALE}
    )


@dataclass(frozen=True)
class ModelSummary:
    """The size-bounded part of a model, broadcast to every task.

    ``discounts`` holds the discount factors for orders 2 and up. ``pivots`` holds the backoff weights of frequent
    single-word contexts.
    """

    unigrams: Unigrams
    router: ShardRouter
    discounts: Sequence[Sequence[float]]
    pivots: Layer

    @property
    def order(self) -> int:
        return len(self.discounts) + 1

    def describe(self, slab: Record, smoothing: float) -> list:
        """Return each document's row number, token count, in-vocabulary token count and unigram score."""
        unigrams = self.unigrams
        starts = lengths_to_offsets(slab["lengths"])[:-1]
        codes, words = pd.factorize(word_ids.unpack_tokens(slab))
        counts = unigrams.count(words)
        probs = (counts + smoothing) / (
            unigrams.n_tokens + smoothing * (unigrams.n_words.sum() + 1)
        )
        sums = (
            np.add.reduceat(values[codes], starts)
            for values in (np.sign(counts), np.log10(probs))
        )
        return [slab["first_row"] + np.arange(len(starts)), slab["lengths"], *sums]

    def send_tokens(self, slab: Record, pass_id: int) -> list:
        """Bundle one pass's n-grams by shard, tagging each with its document's row number."""
        ngrams = word_ids.extract_ngrams(slab, self.order)
        rows = np.repeat(
            slab["first_row"] + np.arange(len(slab["lengths"])), slab["lengths"]
        )
        selected = np.flatnonzero(self.router.wave_of(ngrams[-2]) == pass_id)
        columns = np.stack([column[selected] for column in (*ngrams, rows)])
        return bundle(columns, self.router.shard_of(columns[:-1]))

    def evaluate(
        self, shard: Shard, ngrams: np.ndarray, is_partial: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's backoff order and log probability, excluding terms from the ``contexts`` table."""
        context_indices = shard.locate(ngrams[:-1])
        orders, log_probs = shard.back_off(
            context_indices, ngrams[-1], self.unigrams, self.discounts
        )
        if not is_partial:
            return orders, log_probs + shard.context_terms(context_indices, orders)
        # A hot suffix was observed in training even if none of the n-grams ending in it were routed to this shard.
        for order, (rows, counts) in enumerate(self.router.hot_endings(ngrams), 2):
            missed = orders[rows] < order
            orders[rows[missed]], log_probs[rows[missed]] = order, np.log10(
                counts[missed]
            )
        pivots = Shard([self.pivots])
        return orders, log_probs + pivots.context_terms(
            pivots.locate(ngrams[:-1]), orders
        )


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model saved by :mod:`citydesk.llm.katz_training` in a store's ``language_model`` bundle.

    The ``vocabulary``, ``ngrams`` and ``contexts`` tables grow with the corpus. The last two are partitioned by pass
    (the ``wave`` column).
    """

    store: Store
    summary: ModelSummary

    NAME = "language_model"

    @classmethod
    def load(cls, store: Store) -> KatzModel:
        model_store = store.bundle(cls.NAME)
        settings = model_store.read_settings("settings")
        unigrams = read_unigrams(model_store)
        router = read_router(model_store, Sharding(**settings["sharding"]))
        return cls(
            model_store,
            ModelSummary(
                unigrams,
                router,
                settings["discounts"],
                read_pivots(model_store, unigrams),
            ),
        )

    def score(self, docs: DataFrame, smoothing: float = BASE_SMOOTHING) -> DataFrame:
        """Return one row of scores per row of ``docs``, including rows with null or duplicate IDs.

        The only output columns are ``doc_id``; ``n_tokens``; ``n_known``, the number of tokens seen in training;
        ``score``, the text's base-10 log probability; and ``base_score``, the same under a unigram model with additive
        ``smoothing``. A null or empty text is scored as a single end token. Long texts are not truncated.
        """
        with working_tables(self.store.spark, **LARGE_ROWS) as materialize:
            with working_tables(self.store.spark, **LARGE_ROWS) as materialize_temp:
                slabs = materialize_temp(word_ids.split_into_slabs(docs, F.lit(False)))
                corpus = word_ids.Vocabulary.load(self.store).number(slabs, materialize)
            return self.score_slabs(corpus, smoothing, materialize)

    def score_slabs(
        self, corpus: DataFrame, smoothing: float, keep: Materializer
    ) -> DataFrame:
        """Like :meth:`score`, for slabs (batches of documents) already encoded with this model's word IDs."""
        summary_bc = self.store.spark.sparkContext.broadcast(self.summary)
        pass_scores = [
            self._score_wave(corpus, i, summary_bc, keep)
            for i in range(self.summary.router.sharding.n_waves)
        ]
        scores = (
            reduce(DataFrame.union, pass_scores)
            .groupBy("shard")
            .applyInArrow(_sum_pass_scores, "row long, score double")
        )
        exploded = corpus.select(
            "first_row", F.posexplode("doc_ids").alias("place", "doc_id")
        )
        ids = exploded.selectExpr("first_row + place AS row", "doc_id")
        schema = "row long, n_tokens long, n_known long, base_score double"
        doc_stats = map_large_rows(
            corpus, lambda slab: summary_bc.value.describe(slab, smoothing), schema
        )
        return stored(ids.join(doc_stats, "row").join(scores, "row").drop("row"))

    def _score_wave(
        self, corpus: DataFrame, pass_id: int, summary_bc: Broadcast, keep: Materializer
    ) -> DataFrame:
        """Compute each document's partial score for one pass, returning one bundle per block of rows."""
        schema = arrow_schema(_RESULTS_SCHEMA)
        has_context_shards = self.summary.order > 2

        def score_ngrams(
            shard_id: int, stored_shard: pa.Table, bundles: pa.Table
        ) -> pa.Table:
            queries = unpack_bundles(bundles)
            ngrams = queries[:-1]
            rows = queries[-1]
            shard = Shard.read(next(iter_records(stored_shard), None))
            orders, log_probs = summary_bc.value.evaluate(shard, ngrams, shard_id < 0)
            results = [
                _build_result_table(
                    True, _sum_log_probs_by_document(rows, log_probs), schema
                )
            ]
            if shard_id < 0 and has_context_shards:
                context_bundles = bundle(
                    [*ngrams[:-1], orders, rows],
                    summary_bc.value.router.home_of(ngrams[:-1]),
                )
                results.append(_build_result_table(False, context_bundles, schema))
            return pa.concat_tables(results)

        def score_contexts(
            shard_id: int, stored_shard: pa.Table, bundles: pa.Table
        ) -> pa.Table:
            queries = unpack_bundles(bundles)
            shard = Shard.read(next(iter_records(stored_shard), None))
            log_probs = shard.context_terms(shard.locate(queries[:-2]), queries[-2])
            return _build_result_table(
                True, _sum_log_probs_by_document(queries[-1], log_probs), schema
            )

        with working_tables(self.store.spark, **LARGE_ROWS) as materialize_temp:
            shards = self._shards("ngrams", pass_id)
            rows_per_shard = self.summary.router.sharding.rows_per_shard
            with working_tables(self.store.spark, **LARGE_ROWS) as materialize_tokens:
                tokens = materialize_tokens(
                    map_large_rows(
                        corpus,
                        lambda slab: summary_bc.value.send_tokens(slab, pass_id),
                        BUNDLES,
                    )
                )
                ngram_results = materialize_temp(
                    query_shards(
                        shards,
                        tokens,
                        score_ngrams,
                        _RESULTS_SCHEMA,
                        rows_per_shard,
                        materialize_temp,
                    )
                )
            scores = ngram_results.where("is_final")
            if has_context_shards:
                context_shards = self._shards("contexts", pass_id)
                context_queries = ngram_results.where("NOT is_final")
                scores = scores.union(
                    query_shards(
                        context_shards,
                        context_queries,
                        score_contexts,
                        _RESULTS_SCHEMA,
                        rows_per_shard,
                        materialize_temp,
                    )
                )
            return keep(
                scores.groupBy("shard").applyInArrow(_sum_shard_scores, BUNDLES)
            )

    def _shards(self, table: str, pass_id: int) -> DataFrame:
        return (
            self.store.read(table, f"{SHARDS_SCHEMA}, wave int")
            .where(F.col("wave") == pass_id)
            .drop("wave")
        )
