"""Test the source audit on synthetic documents against a dense, pure-Python integer reference implementation."""

import re
from collections import Counter
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from citydesk.llm import queries, queries_sql, run_lengths
from citydesk.llm.divergence import SourceProfiles
from citydesk.operators.reshape import create_literal_table
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import assert_results_equal, rows, sql

DOCUMENTS_SCHEMA = "lang string, source string, text string"


def weights(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
    total = sum(counts[term] + 5 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}


def rank_by_value(values: dict[str, int]) -> list[tuple]:
    sorted_keys = sorted(values, key=lambda key: (-values[key], key.encode()))
    return [(key, values[key], rank) for rank, key in enumerate(sorted_keys, 1)]


def reference_audit(
    docs: list[tuple], min_documents: int, n_terms: int
) -> tuple[list, list]:
    docs_by_lang, pairs, terms = {}, [], []
    for lang, source, text in docs:
        tokens = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        docs_by_lang.setdefault(lang or "", {}).setdefault(source or "", []).append(
            tokens
        )
    for lang, sources in docs_by_lang.items():
        doc_freq = Counter(
            term
            for texts in sources.values()
            for tokens in texts
            for term in set(tokens)
        )
        vocabulary = [term for term in doc_freq if doc_freq[term] >= min_documents]
        counts = {
            source: Counter(term for tokens in texts for term in tokens)
            for source, texts in sources.items()
        }
        columns = {source: weights(counts[source], vocabulary) for source in sources}
        q = weights(sum(counts.values(), Counter()), vocabulary)
        for source, p in columns.items():
            distances = {
                name: sum(abs(p[t] - other[t]) for t in p)
                for name, other in columns.items()
                if name != source
            }
            excess = {
                term: p[term] - q[term]
                for term in p
                if counts[source][term] and p[term] > q[term]
            }
            pairs += [(lang, source, *row) for row in rank_by_value(distances)]
            terms += [(lang, source, *row) for row in rank_by_value(excess)[:n_terms]]
    return sorted(pairs), sorted(terms)


@settings(deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(0, 40))
def test_run_length_encoded_distances_match_dense_distances(seed, length):
    dense = np.random.default_rng(seed).choice([3, 3, 3, 3, 1, 7, 7], (4, length))
    encoded = [
        run_lengths.encode(np.flatnonzero(column != 3), column[column != 3], 3, length)
        for column in dense
    ]
    for column, runs in zip(dense, encoded):
        assert (
            np.repeat(runs.values, np.diff(runs.ends, prepend=0)).tolist()
            == column.tolist()
        )
        assert len(runs.ends) == 1 + np.count_nonzero(np.diff(column))
    assert (
        run_lengths.distances(encoded[0], encoded[1:]).tolist()
        == np.abs(dense[1:] - dense[0]).sum(axis=1).tolist()
    )


def test_audit_matches_reference_on_edge_cases_across_blocks_and_panels(
    spark, nothing_is_small
):
    rng = Random(0)
    words = [*prose(0, 60).split(), "É", "é", "Don't", "x2y", "日本"]
    sources = ["hot"] * 6 + [None, "", "é", *"abcdefgh"]
    docs = [
        (
            rng.choice(["en", "fr", None]),
            rng.choice(sources),
            " ".join(rng.choices(words[n % 30 :], k=20)),
        )
        for n in range(200)
    ]
    docs += [("en", "odd", text) for text in EDGE_CASE_TEXTS * 3]
    docs += [
        ("en", "mute", "123"),
        ("en", "mute too", None),
        ("rare", "a", "one"),
        ("rare", "b", "two"),
    ]
    docs += [("alone", "a", "the same")] * 4
    docs_df = (
        create_literal_table(spark, docs, DOCUMENTS_SCHEMA)
        .repartition(3)
        .selectExpr("*", "1 AS term", "2 AS n", "3 AS `a.b`")
    )
    profiles = SourceProfiles.count(docs_df, min_documents=3)
    expected_pairs, expected_terms = reference_audit(docs, 3, 7)
    assert (
        rows(profiles.distances(terms_per_block=16, sources_per_panel=4))
        == expected_pairs
    )
    assert rows(profiles.distinctive_terms(7)) == expected_terms
    assert ("rare", "a", "b", 0, 1) in expected_pairs


def test_term_reordering_compresses_equal_counts_into_few_runs(spark):
    words = sorted(set(prose(1, 600).split()))
    docs = [
        ("en", source, " ".join(words[::step]))
        for source, step in (("all", 1), ("even", 2), ("third", 3))
    ]
    columns = SourceProfiles.count(
        create_literal_table(spark, docs, DOCUMENTS_SCHEMA), min_documents=1
    ).columns()
    assert max(len(row["ends"]) for row in columns.collect()) <= 4


def test_empty_input_returns_empty_reports(spark):
    profiles = SourceProfiles.count(create_literal_table(spark, [], DOCUMENTS_SCHEMA))
    assert rows(profiles.distances()) == rows(profiles.distinctive_terms()) == []


def test_query_matches_reference_sql(spark, corpus):
    assert_results_equal(
        queries.source_divergence(spark, corpus),
        sql(corpus, queries_sql.SOURCE_DIVERGENCE),
    )
