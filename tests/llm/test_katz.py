"""Test the sharded Katz backoff model against a recursive, dict-based reference. The small corpora are synthetic."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkContext
from pyspark.sql import functions as F

from citydesk.llm import ngram_shards, queries
from citydesk.llm.backoff import good_turing_discounts
from citydesk.llm.katz import KatzModel
from citydesk.llm.katz_training import fit_and_score, fit_katz
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import to_pandas, rows


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKatz:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        count_of_counts = defaultdict(Counter)
        for text in texts:
            for context, word in self.ngrams(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        for context, counts in self.followers.items():
            count_of_counts[len(context)].update(counts.values())
        self.factors = {
            size: good_turing_discounts(
                [count_of_counts[size][count] for count in range(1, 7)]
            )
            for size in range(order)
        }
        self.distribution = cache(self._distribution)

    def ngrams(self, text: str | None) -> list[tuple]:
        padded = ["start"] * (self.order - 1) + tokens(text)
        return [
            (tuple(padded[start : start + self.order - 1]), word)
            for start, word in enumerate(tokens(text))
        ]

    def _distribution(self, context: tuple) -> tuple[dict, float]:
        counts = self.followers[context]
        discounts = self.factors[len(context)]
        discounted = {
            word: count * discounts[count - 1] if count <= 5 else count
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == dict(counts))
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        backoff_weight = (1 - math.fsum(discounted.values()) / total) / (
            1 - lower_order_mass
        )
        return {
            word: count / total for word, count in discounted.items()
        }, backoff_weight

    def probability(self, context: tuple, word) -> float:
        seen_probs, backoff_weight = self.distribution(context)
        return seen_probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def describe(self, text: str | None) -> tuple:
        counts, words = self.followers[()], tokens(text)
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        base_score = sum(
            math.log10((counts[word] + 0.1) / smoothed_total) for word in words
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in self.ngrams(text))
        return len(words), sum(word in counts for word in words), base_score, score


def generate_sentences(seed: int, n: int) -> list[str]:
    """Generate texts where each word mostly depends on the previous two and one hot word is a third of all tokens."""
    rng, texts = Random(seed), []
    for _ in range(n):
        word_ids = [0, 0]
        for _ in range(rng.randint(1, 30)):
            likely_id = (3 * word_ids[-1] + word_ids[-2] + 1) % 12
            word_ids.append(
                rng.choices([likely_id, 0, int(rng.paretovariate(0.4))], [5, 3, 2])[0]
            )
        texts.append(" ".join(f"W{word_id}" for word_id in word_ids[2:]))
    return texts


def assert_scores_match_reference(
    result, reference: ReferenceKatz, docs: list[tuple]
) -> None:
    expected = sorted(
        [(str(doc_id), *reference.describe(text)) for doc_id, text in docs]
    )
    actual = sorted((str(doc_id), *values) for doc_id, *values in rows(result))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9, atol=1e-8
    )


def test_mass_removed_by_discounting_equals_singleton_count():
    count_of_counts = [1000, 300, 140, 80, 50, 35]
    discounts = good_turing_discounts(count_of_counts)
    assert discounts[0] == pytest.approx((2 * 300 / 1000 - 0.21) / (1 - 0.21))
    assert sum(
        (1 - discount) * count * count_of_counts[count - 1]
        for count, discount in enumerate(discounts, 1)
    ) == pytest.approx(1000)
    assert (
        good_turing_discounts([0] * 6)
        == good_turing_discounts([0, 9, 0, 4, 0, 1])
        == [1] * 5
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.just(0), st.integers(0, 300))
    )
)
def test_pack_columns_round_trips(records):
    columns = np.array(records, np.int64).reshape(-1, 3).T
    assert (
        ngram_shards.unpack_columns(ngram_shards.pack_columns(columns)).tolist()
        == columns.tolist()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 2**31, 2**38, 2**62])] * 3)))
def test_sort_order_is_stable_for_any_bit_width(records):
    order = ngram_shards.sort_order(*np.array(records, np.int64).reshape(-1, 3).T)
    assert order.tolist() == sorted(range(len(records)), key=records.__getitem__)


def test_probabilities_sum_to_one_for_every_context():
    reference = ReferenceKatz(generate_sentences(0, 100), 3)
    vocabulary = [*reference.followers[()], "unknown"]
    for context in [*reference.followers, ("never", "seen")]:
        assert math.fsum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_reference_with_multiple_shard_waves_and_hot_contexts(
    spark, store, monkeypatch, order
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(ngram_shards, "MAX_WAVES", 2)
    texts = [
        *generate_sentences(1, 200),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["new " * 90] * 12,
    ]
    docs = [*enumerate(texts), (5, texts[5]), (None, texts[6])]
    is_training = (F.col("doc_id") % 4 > 0) & (F.col("doc_id") < 222)
    model, scores = fit_and_score(
        documents(spark, docs).repartition(4),
        is_training,
        store,
        order,
        rows_per_shard=100,
    )
    router = model.summary.router
    assert (
        router.sharding.n_waves == 2
        and router.sharding.first_rare > 5
        and (len(router.hot) > 1) == (order > 2)
    )
    assert all(min(discounts) < 1 for discounts in model.summary.discounts)
    train_texts = [
        text
        for doc_id, text in docs
        if doc_id is not None and doc_id % 4 and doc_id < 222
    ]
    assert_scores_match_reference(scores, ReferenceKatz(train_texts, order), docs)


def test_each_wave_emits_one_row_per_document_block(spark, store, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(ngram_shards, "MAX_WAVES", 2)
    score_wave, row_counts = KatzModel._score_wave, []

    def score_wave_spy(*args):
        partial_sums = score_wave(*args)
        row_counts.append(partial_sums.count())
        return partial_sums

    monkeypatch.setattr(KatzModel, "_score_wave", score_wave_spy)
    texts = generate_sentences(4, 100)
    docs = list(enumerate(texts))
    _, scores = fit_and_score(
        documents(spark, docs).coalesce(1), F.lit(True), store, rows_per_shard=100
    )
    assert row_counts == [1, 1]
    assert_scores_match_reference(scores, ReferenceKatz(texts, 3), docs)


def test_reloaded_model_scores_unseen_text_higher_than_reversed_text(spark, store):
    train_texts = generate_sentences(2, 600)
    unseen_texts = generate_sentences(3, 60)
    fit_katz(documents(spark, train_texts), store)
    docs = list(
        enumerate(
            [
                *unseen_texts,
                *[" ".join(reversed(text.split())) for text in unseen_texts],
            ]
        )
    )
    scores = KatzModel.load(store).score(documents(spark, docs))
    assert_scores_match_reference(scores, ReferenceKatz(train_texts, 3), docs)
    forward, backward = (
        to_pandas(scores.where(predicate)).sum()
        for predicate in ("doc_id < 60", "doc_id >= 60")
    )
    assert forward.base_score == pytest.approx(backward.base_score)
    assert forward.score > 0.9 * max(backward.score, forward.base_score)


def test_model_fit_on_empty_corpus_returns_zero_log_probability(spark, store):
    model, scores = fit_and_score(documents(spark, []), F.lit(True), store)
    assert scores.isEmpty()
    assert rows(model.score(documents(spark, ["a b", None]))) == [
        (0, 3, 0, 0.0, 0.0),
        (1, 1, 0, 0.0, 0.0),
    ]


def test_query_matches_reference_fit_on_90_percent_split(spark, data):
    data_dir = str(data / "sf0.001")
    docs = rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in docs
    }
    reference = ReferenceKatz(
        [text for doc_id, text in docs if not held_out[doc_id]], 3
    )
    result = queries.language_model_scores(spark, data_dir)
    assert_scores_match_reference(
        result.drop("held_out", "train_tokens"), reference, docs
    )
    expected = [(*row, reference.followers[()].total()) for row in held_out.items()]
    assert rows(result.select("doc_id", "held_out", "train_tokens")) == expected
