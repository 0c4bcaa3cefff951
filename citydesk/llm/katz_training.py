"""Train a Katz backoff model: count n-grams of all orders at once, discount them, then compute backoff weights."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.llm import backoff, word_ids
from citydesk.llm.backoff import (
    MAX_DISCOUNTED_COUNT,
    SHARDS_SCHEMA,
    Layer,
    Shard,
    Unigrams,
    apply_discounts,
    encode_keys,
    decode_keys,
)
from citydesk.llm.batches import (
    Record,
    arrow_schema,
    map_large_rows,
    lengths_to_offsets,
    iter_records,
    run_starts,
)
from citydesk.llm.katz import (
    BASE_SMOOTHING,
    KatzModel,
    ModelSummary,
    read_pivots,
    read_router,
    read_unigrams,
)
from citydesk.llm.ngram_shards import (
    BUNDLES,
    ROWS_PER_SHARD,
    ShardRouter,
    Sharding,
    bundle,
    hash_ngrams,
    merge_counts,
    pack_columns,
    sort_order,
    unpack_bundles,
    unpack_columns,
)
from citydesk.llm.tables import LARGE_ROWS, Materializer, stored, working_tables
from citydesk.sources.store import Store

ORDER = 3

# A word or suffix is frequent if its count exceeds both a quarter of a shard and one in this many tokens.
# The second condition bounds the number of frequent keys.
_FREQUENT_ONE_IN = 1_000_000
_SHARD_COUNTS_SCHEMA = """
    shard long, contexts array<binary>, ngrams array<binary>, related array<binary>, n_with_count array<array<long>>"""


def fit_katz(
    docs: DataFrame,
    store: Store,
    order: int = ORDER,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> KatzModel:
    """Train a model on all documents and save it. ``rows_per_shard`` does not affect the probabilities.

    Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended, even to null or empty text.
    Rows are not deduplicated. All out-of-vocabulary words map to a single unknown word, so a model trained on an empty
    table assigns probability 1 to every text.
    """
    with working_tables(store.spark, **LARGE_ROWS) as materialize:
        return _fit(docs, F.lit(True), store, order, rows_per_shard, materialize)[0]


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    store: Store,
    order: int = ORDER,
    smoothing: float = BASE_SMOOTHING,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> tuple[KatzModel, DataFrame]:
    """Train as in :func:`fit_katz` on rows matching ``is_training``, then score all rows, reading ``docs`` once."""
    with working_tables(store.spark, **LARGE_ROWS) as materialize:
        model, corpus = _fit(
            docs, is_training, store, order, rows_per_shard, materialize
        )
        return model, model.score_slabs(corpus, smoothing, materialize)


def _fit(
    docs: DataFrame,
    is_training: Column,
    store: Store,
    order: int,
    rows_per_shard: int,
    keep: Materializer,
) -> tuple[KatzModel, DataFrame]:
    if order < 2:
        raise ValueError("A backoff model has an order of at least 2.")
    with store.new_bundle(KatzModel.NAME) as model_store:
        with working_tables(store.spark, **LARGE_ROWS) as materialize_temp:
            slabs = materialize_temp(word_ids.split_into_slabs(docs, is_training))
            vocabulary, corpus = word_ids.Vocabulary.learn(
                slabs, model_store, rows_per_shard, keep
            )
        classes = vocabulary.table.groupBy("count").agg(
            F.min("id").alias("first_id"), F.count("*").alias("n_words")
        )
        model_store.write("count_classes", classes)
        unigrams = read_unigrams(model_store)
        router = _build_router(corpus, unigrams, order, rows_per_shard, model_store)
        summary = _fit_shards(
            corpus, _NgramCounter(order, router), unigrams, model_store
        )
        model_store.write_settings(
            "settings",
            {"sharding": asdict(router.sharding), "discounts": summary.discounts},
        )
    return KatzModel(model_store, summary), corpus


def _build_router(
    corpus: DataFrame,
    unigrams: Unigrams,
    order: int,
    rows_per_shard: int,
    model_store: Store,
) -> ShardRouter:
    """Plan the sharding and count hot suffixes, which are too frequent for one shard and have only frequent words."""
    threshold = max(
        rows_per_shard // 4,
        unigrams.n_tokens // _FREQUENT_ONE_IN,
        MAX_DISCOUNTED_COUNT + 1,
    )
    n_words = unigrams.n_words * (unigrams.counts > threshold)
    first_rare = word_ids.FIRST_WORD + int(n_words.sum())
    n_frequent = int(unigrams.counts @ n_words)
    n_cores = model_store.spark.sparkContext.defaultParallelism
    sharding = Sharding.of(
        unigrams.n_tokens - n_frequent, n_frequent, first_rare, rows_per_shard, n_cores
    )

    def count_suffixes(slab: Record) -> list:
        ngrams = word_ids.extract_ngrams(slab, order - 1)
        keys = [np.zeros(0, np.int64)]
        rows = np.flatnonzero(
            (ngrams[-1] < first_rare) & np.repeat(slab["is_training"], slab["lengths"])
        )
        for length in range(2, order):
            rows = rows[ngrams[-length][rows] < first_rare]
            keys.append(hash_ngrams([words[rows] for words in ngrams[-length:]]))
        return list(np.unique(np.concatenate(keys), return_counts=True))

    suffixes = (
        map_large_rows(corpus, count_suffixes, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("count"))
    )
    model_store.write("hot_endings", suffixes.filter(F.col("count") > threshold))
    return read_router(model_store, sharding)


@dataclass(frozen=True)
class _NgramCounter:
    """Counts n-grams on executors. Only the highest order is shuffled; each shard derives the lower orders from it."""

    order: int
    router: ShardRouter

    def count_slab(self, slab: Record, pass_id: int) -> list:
        ngrams = word_ids.extract_ngrams(slab, self.order)
        is_training = np.repeat(slab["is_training"], slab["lengths"])
        selected = np.flatnonzero(
            (self.router.wave_of(ngrams[-2]) == pass_id) & is_training
        )
        # Only n-grams that end in frequent words can skew a shard, so only those are pre-aggregated before the shuffle.
        is_frequent = (
            np.maximum(ngrams[-2][selected], ngrams[-1][selected])
            < self.router.sharding.first_rare
        )
        frequent, rare = (
            np.stack([*(words[rows] for words in ngrams), np.ones_like(rows)])
            for rows in (selected[is_frequent], selected[~is_frequent])
        )
        columns = np.hstack([merge_counts(frequent), rare])
        return bundle(columns, self.router.shard_of(columns[:-1]))

    def count_shard(self, bundles: Iterator[Record]) -> list:
        """Aggregate a shard's bundles into one ``_SHARD_COUNTS_SCHEMA`` row.

        For each n-gram, ``related`` holds its count in other shards and the count of its lower-order suffix.
        """
        pending, n_unmerged = [], 0
        for row in bundles:
            pending.append(unpack_columns(row["rows"]))
            if (
                n_unmerged := n_unmerged + row["n_rows"]
            ) > 2 * self.router.sharding.rows_per_shard:
                pending = [merge_counts(np.hstack(pending))]
                n_unmerged = 0
        columns, pending = np.hstack(pending), None
        return [
            [row["shard"]],
            *(
                [list(column)]
                for column in zip(*self._layers(columns[:-1], columns[-1]))
            ),
        ]

    def _layers(self, ngrams: np.ndarray, ngram_counts: np.ndarray) -> Iterator[tuple]:
        """Yield the packed counts for each order, starting with bigrams.

        Rows stay sorted by last word within each context, so one sort per layer makes equal n-grams adjacent.
        """
        rows = sort_order(ngrams[-1])
        context_indices = prev_counts = np.zeros_like(rows)
        for index, column in enumerate(ngrams[-2::-1]):
            words = column.take(rows)
            sort_indices = sort_order(context_indices, words)
            rows = rows.take(sort_indices)
            contexts = encode_keys(context_indices, words.take(sort_indices))
            is_new = np.diff(contexts, prepend=-1) > 0
            context_indices = is_new.cumsum() - 1
            keys = encode_keys(context_indices, ngrams[-1].take(rows))
            starts = run_starts(keys)
            bounds = np.append(starts, len(keys))
            local_counts = np.diff(lengths_to_offsets(ngram_counts.take(rows))[bounds])
            counts = local_counts.copy()
            suffix_counts = prev_counts[sort_indices[starts]]
            if index + 2 < self.order:
                hot_rows, totals = next(
                    islice(
                        self.router.hot_endings(ngrams.take(rows[starts], axis=1)),
                        index,
                        None,
                    )
                )
                counts[hot_rows] = totals
                prev_counts = np.repeat(counts, np.diff(bounds))
            count_of_counts = np.bincount(
                np.minimum(counts, MAX_DISCOUNTED_COUNT + 2),
                minlength=MAX_DISCOUNTED_COUNT + 3,
            )[1:-1]
            packed = backoff.pack_keyed(
                contexts[np.flatnonzero(is_new)]
            ), backoff.pack_keyed(keys[starts], counts)
            yield *packed, pack_columns(
                [counts - local_counts, suffix_counts]
            ), count_of_counts.tolist()


def _iter_layer_sums(
    shard_counts: Record, unigrams: Unigrams, discounts: Sequence[Sequence[float]]
) -> Iterator[tuple[Layer, list[np.ndarray]]]:
    """Yield each layer's contexts with this shard's partial sums for :meth:`Layer.weighed`."""
    for index, (lower_factors, factors) in enumerate(
        pairwise([unigrams.discounts, *discounts])
    ):
        [contexts] = backoff.unpack_keyed(shard_counts["contexts"][index])
        ngrams, counts = backoff.unpack_keyed(shard_counts["ngrams"][index])
        remote_counts, suffix_counts = unpack_columns(shard_counts["related"][index])
        context_indices, words = decode_keys(ngrams)
        # Prorate a hot n-gram's lower-order mass across the shards that share it, to avoid double counting.
        lower_mass = apply_discounts(
            suffix_counts if index else unigrams.count(words), lower_factors
        ) * (1 - remote_counts / counts)
        terms = (
            counts - remote_counts,
            counts - apply_discounts(counts, factors),
            lower_mass,
        )
        yield Layer.neutral(contexts), [
            np.bincount(context_indices, term) for term in terms
        ]


def _compute_shard_weights(shard_counts: Record, summary: ModelSummary) -> list:
    layers, totals = [], summary.unigrams.totals
    for layer, sums in _iter_layer_sums(
        shard_counts, summary.unigrams, summary.discounts
    ):
        if shard_counts["shard"] >= 0:
            layer = Layer.weighed(layer.contexts, sums, totals)
        layers, totals = [*layers, layer], layer.totals
    return Shard(layers).as_row(shard_counts["shard"], list(shard_counts["ngrams"]))


def _emit_partial_context_sums(shard_counts: Record, summary: ModelSummary) -> list:
    """Bundle a partial shard's longest contexts by context shard, with their sums for orders 3 and up.

    A shorter context's sums appear only on the first row that extends it.
    """
    (pivots, _), *higher_layers = _iter_layer_sums(
        shard_counts, summary.unigrams, summary.discounts
    )
    contexts = pivots.contexts[None]
    sums = np.zeros((0, len(pivots.contexts)))
    for layer, layer_sums in higher_layers:
        parent_indices, words = decode_keys(layer.contexts)
        inherited = np.zeros((len(sums), len(parent_indices)))
        inherited[:, run_starts(parent_indices)] = sums
        contexts = np.vstack([words, contexts.take(parent_indices, axis=1)])
        sums = np.vstack([inherited, *layer_sums])
    return bundle([*contexts, *sums.view(np.int64)], summary.router.home_of(contexts))


def _compute_merged_context_weights(bundles: pa.Table, summary: ModelSummary) -> list:
    # Sort the bundles so that floating-point rounding is deterministic across task retries.
    contexts, partial_sums = np.split(
        unpack_bundles(bundles.sort_by("rows")), [summary.order - 1]
    )
    (pivots, _), *higher_layers = backoff.index_contexts(contexts)
    layers = [Layer.neutral(pivots)]
    totals = summary.pivots.totals[np.searchsorted(summary.pivots.contexts, pivots)]
    for (keys, indices), sums in zip(
        higher_layers, np.split(partial_sums.view(np.float64), len(higher_layers))
    ):
        layers.append(
            Layer.weighed(keys, [np.bincount(indices, term) for term in sums], totals)
        )
        totals = layers[-1].totals
    return Shard(layers).as_row(bundles["shard"][0].as_py())


def _run_count_pass(
    corpus: DataFrame, counter_bc: Broadcast, pass_id: int
) -> DataFrame:
    schema = arrow_schema(_SHARD_COUNTS_SCHEMA)

    def count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles = (row for batch in batches for row in iter_records(batch))
        yield pa.record_batch(counter_bc.value.count_shard(bundles), schema=schema)

    partial_counts = map_large_rows(
        corpus, lambda slab: counter_bc.value.count_slab(slab, pass_id), BUNDLES
    )
    return partial_counts.groupBy("shard").applyInArrow(
        count_shard, _SHARD_COUNTS_SCHEMA
    )


def _build_summary(
    counts_df: DataFrame, counter: _NgramCounter, unigrams: Unigrams, model_store: Store
) -> ModelSummary:
    count_of_counts = F.col("n_with_count")
    layers = range(counter.order - 1)
    aggs = [
        F.array(
            *[F.sum(count_of_counts[layer][i]) for i in range(MAX_DISCOUNTED_COUNT + 1)]
        )
        for layer in layers
    ]
    discounts = [
        backoff.good_turing_discounts([n or 0 for n in layer])
        for layer in counts_df.agg(*aggs).first()
    ]
    unigrams_bc = model_store.spark.sparkContext.broadcast(unigrams)

    def sum_pivots(shard: Record) -> list:
        layer, sums = next(_iter_layer_sums(shard, unigrams_bc.value, discounts))
        return [layer.contexts, *sums]

    schema = "pivot long, total double, freed double, shorter double"
    partial_sums = map_large_rows(counts_df.filter("shard < 0"), sum_pivots, schema)
    model_store.write(
        "frequent_pivots",
        partial_sums.groupBy("pivot").agg(
            *[F.sum(name).alias(name) for name in partial_sums.columns[1:]]
        ),
    )
    return ModelSummary(
        unigrams, counter.router, discounts, read_pivots(model_store, unigrams)
    )


def _fit_shards(
    corpus: DataFrame, counter: _NgramCounter, unigrams: Unigrams, model_store: Store
) -> ModelSummary:
    """Build and write the ``ngrams`` and ``contexts`` tables, and return the model summary."""
    spark = model_store.spark
    schema = arrow_schema(SHARDS_SCHEMA)
    with ExitStack() as stack:
        # Each pass has its own ExitStack so its counts are deleted as soon as its weighted shards are written.
        pass_stacks = [
            stack.enter_context(ExitStack())
            for _ in range(counter.router.sharding.n_waves)
        ]
        materializers = [
            pass_stack.enter_context(working_tables(spark, **LARGE_ROWS))
            for pass_stack in pass_stacks
        ]
        counter_bc = spark.sparkContext.broadcast(counter)
        pass_counts = [
            materialize(_run_count_pass(corpus, counter_bc, i))
            for i, materialize in enumerate(materializers)
        ]
        summary = _build_summary(
            reduce(DataFrame.union, pass_counts), counter, unigrams, model_store
        )
        summary_bc = spark.sparkContext.broadcast(summary)

        def build_context_shard(bundles: pa.Table) -> pa.Table:
            return pa.table(
                _compute_merged_context_weights(bundles, summary_bc.value),
                schema=schema,
            )

        ngrams_path, contexts_path = (
            stack.enter_context(model_store.new_version(name))
            for name in ("ngrams", "contexts")
        )
        for pass_id, shards in enumerate(pass_counts):
            weighted = map_large_rows(
                shards,
                lambda shard: _compute_shard_weights(shard, summary_bc.value),
                SHARDS_SCHEMA,
            )
            stored(weighted, f"{ngrams_path}/wave={pass_id}", **LARGE_ROWS)
            if counter.order > 2:
                partial_sums = map_large_rows(
                    shards.filter("shard < 0"),
                    lambda shard: _emit_partial_context_sums(shard, summary_bc.value),
                    BUNDLES,
                )
                stored(
                    partial_sums.groupBy("shard").applyInArrow(
                        build_context_shard, SHARDS_SCHEMA
                    ),
                    f"{contexts_path}/wave={pass_id}",
                    **LARGE_ROWS,
                )
            pass_stacks[pass_id].close()
    return summary
