"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

from itertools import product
from math import prod
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citydesk.llm import queries, toxicity
from citydesk.llm.abuse_grammar import Lexicon, clause_rules
from citydesk.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, with_toxicity
from citydesk.llm.transducers import Transducer
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose
from tests.support import roc_auc


def paths(transducer, symbols, state=0):
    """Return the output and weight of every accepting path."""
    if not symbols:
        return [((), 1.0)] * (state in transducer.finals)
    return [
        ((output, *suffix), weight * suffix_weight)
        for target, output, weight in transducer.arcs[state][symbols[0]]
        for suffix, suffix_weight in paths(transducer, symbols[1:], target)
    ]


def test_composed_transducer_weight_matches_sequential_application():
    first = Transducer.from_rule(
        "ab", 0, lambda n, symbol: [((n + 1) % 3, symbol, 1.5), (n, "a", 0.5 + n)], bool
    )
    second = Transducer.from_rule(
        "ab", "a", lambda last, symbol: [(symbol, last, 2 if last != symbol else 0.9)]
    )
    for symbols in product("ab", repeat=5):
        weights = [
            w1 * w2
            for intermediate, w1 in paths(first, symbols)
            for _, w2 in paths(second, intermediate)
        ]
        assert first.compose(second).best_weight(
            [[(s, 1.0)] for s in symbols]
        ) == pytest.approx(max(weights))


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What an idiot", [1]),
        ("You are a complete idiot!", [3]),
        ("Stupid idiot", [1.5]),
        ("Nobody is an idiot", [0.1]),
        ("You aren’t stupid", [0.2]),
        ("No, you idiot", [2]),
        ("It is not nice but you are stupid", [2]),
        ("The report called it stupid", [0.2]),
        ('"Go away. Idiot" was the reply. Moron', [0.2, 1]),
        ("I'll hurt you", [3]),
        ("Kill yourself", [3]),
        ("I would never hurt you", [0.3]),
        ("I will kill the process", [0.15]),
        ("Those shoes hurt you", []),
        ("Take out the trash", []),
        ("You take out the trash", []),
        ("You are trash", [0.8]),
        ("I said I will kill you", [3]),
        ("I told you, you are a stupid idiot", [3]),
        ("I have said that you are an idiot", [2]),
        ("I think he said you are an idiot", [0.4]),
        ("An idiomatic scumble", []),
    ],
)
def test_clause_weight_depends_on_target_negation_and_reported_speech(text, weights):
    assert Lexicon().clause_weights(pa.array(["fine", text])) == [
        [],
        pytest.approx(weights),
    ]


def test_clause_weights_match_brute_force_rule_application():
    rng = Random(0)
    rules = clause_rules()
    lexicon = Lexicon(stems={"zorbl": 0.7})
    words = 'the the idiot estúpido zorblish trash total kill töten will you i not said " ,'.split()
    clauses = [rng.choices(words, k=rng.randint(1, 7)) for _ in range(500)]
    expected = []
    for clause in clauses:
        choices = [
            list(zip(*choice)) for choice in product(*map(lexicon.readings, clause))
        ]
        taggings = [(tags, prod(weights)) for tags, weights in choices]
        for rule in rules:
            taggings = [
                (output, weight * factor)
                for tags, weight in taggings
                for output, factor in paths(rule, tags)
            ]
        expected.append(pytest.approx(sorted(weight for _, weight in taggings)[-1:]))
    assert (
        lexicon.clause_weights(
            pa.array([" ".join(clause).upper() for clause in clauses])
        )
        == expected
    )


def test_fitted_model_requires_target_for_mild_words_and_flags_self_quoted_abuse(
    spark, corpus
):
    texts = [
        "Take out the trash",
        "I said I will kill you",
        "I told you, you are a stupid idiot",
        "You are trash",
    ]
    assert set(
        collect_by_doc_id(
            drop_toxic(documents(spark, texts), queries.toxicity_model(spark, corpus)),
            "text",
        )
    ) == {0}


def test_untrained_model_drops_abuse_and_keeps_mentions_and_edge_cases(spark):
    texts = [
        "You are an idiot",
        "I will kill you",
        "You are not an idiot",
        'She wrote "you idiot"',
        *EDGE_CASE_TEXTS,
    ]
    assert set(collect_by_doc_id(drop_toxic(documents(spark, texts)), "text")) == set(
        range(2, len(texts))
    )
    scores = collect_by_doc_id(
        with_toxicity(documents(spark, [None, "", f"{prose(1, 200_000)}. You idiot"])),
        "toxicity",
    )
    assert 0 < scores[0] == scores[1] < 0.5 < scores[2] < 1
    assert with_toxicity(documents(spark, [])).collect() == []


def test_training_generalizes_stems_and_downweights_harmless_seed_words(spark):
    texts = [
        f"{prose(n, 40)} {f'zorbl{prose(n, 1)}' if n % 5 == 0 else 'loser'}"
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    filtered_df = drop_toxic(
        documents(spark, ["a zorblish day", "a loser", "not zorblish"]), model
    )
    assert set(collect_by_doc_id(filtered_df, "text")) == {1, 2}


def test_training_drops_near_duplicates_but_keeps_texts_sharing_a_passage(
    spark, monkeypatch
):
    training_texts = []

    def fake_learn_lexicon(examples, keep):
        training_texts.extend(row["text"] for row in examples.collect())
        return Lexicon()

    monkeypatch.setattr(toxicity, "_learn_lexicon", fake_learn_lexicon)
    texts = [f"{prose(99, 60)}\n{prose(n, 40)}" for n in range(31)]
    rows = [
        *enumerate(texts[:30]),
        (0, texts[30]),
        (30, texts[1]),
        (32, f"{texts[1]} again"),
    ]
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(33)], "doc_id long, toxic int"
    )
    fit_toxicity(documents(spark, rows), labels)
    assert sorted(training_texts) == sorted(texts)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_model_stays_untrained_without_both_classes(spark, labels):
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    assert fit_toxicity(documents(spark, ["a", None]), labels_df) == ToxicityModel()


def test_query_is_accurate_on_held_out_labels(spark, data):
    input_dir = str(data / "sf0.1")
    scores = queries.toxicity_scores(spark, input_dir).where("held_out")
    labeled = scores.join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    ).toPandas()
    true_positives = (labeled["predicted"] & labeled["toxic"]).sum()
    # Some corrupted documents keep their toxic label but none of their abusive words, which caps ROC AUC near 0.97.
    intact = labeled[labeled["quality"] == 1]
    assert (
        roc_auc(intact["toxic"], intact["score"]) > 0.995
        and roc_auc(labeled["toxic"], labeled["score"]) > 0.96
    )
    assert (
        true_positives / labeled["predicted"].sum() > 0.9
        and true_positives / labeled["toxic"].sum() > 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    flipped = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    queries.read_table(spark, corpus, "labels").withColumn(
        "toxic", flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, corpus, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        queries.toxicity_model(spark, str(tmp_path))
        == queries.toxicity_model(spark, corpus)
        != ToxicityModel()
    )
