import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from citydesk.llm import decontamination, queries
from citydesk.llm.decontamination import (
    EDIT,
    MATCH,
    MatchThresholds,
    align,
    drop_contaminated,
    find_overlaps,
    with_contamination,
)
from citydesk.llm.seeds import compute_word_surprisal
from citydesk.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    prose,
)
from tests.support import assert_results_equal

BENCHMARK_ITEMS = [prose(1000 + i, 40) for i in range(6)]


def reference_score(item, passage):
    dp = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            match_score = MATCH if item_word == passage_word else -EDIT
            dp[i + 1, j + 1] = max(
                0, dp[i, j] + match_score, dp[i, j + 1] - EDIT, dp[i + 1, j] - EDIT
            )
    return dp.max()


def benchmark(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "item_id long, text string"
    ).checkpoint()


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=20)
)
def test_alignment_score_and_span_match_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


def test_detects_edited_copies_and_ignores_incidental_overlaps(spark):
    words = [item.split(" ") for item in BENCHMARK_ITEMS]
    passages = [
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[1].upper().replace(" ", ",\n"),
        " ".join(
            "other" if pos % 4 == 3 else word for pos, word in enumerate(words[2])
        ),
        " ".join(
            f"{word} indeed" if pos % 5 == 0 else word
            for pos, word in enumerate(words[3])
            if pos % 7
        ),
        " ".join(words[4][20:] + words[4][:20]),
        " ".join(words[5][:6]),
        " ".join(sorted(words[5])),
    ]
    texts = [
        f"{prose(i, 300)} 😀 {passage}. {prose(50 + i, 9)}"
        for i, passage in enumerate(passages)
    ]
    docs = documents(
        spark,
        [
            *texts,
            *EDGE_CASE_TEXTS,
            f"{prose(9, 100_000)} {BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[1]}",
        ],
    )
    items = benchmark(
        spark, [*BENCHMARK_ITEMS, None, "", "two words", BENCHMARK_ITEMS[0]]
    )

    overlaps = {
        (row["doc_id"], row["item_id"]): row
        for row in find_overlaps(docs, items).collect()
    }
    last_id = len(texts) + len(EDGE_CASE_TEXTS)
    assert set(overlaps) == {
        *zip(range(5), range(5)),
        (0, 9),
        (last_id, 0),
        (last_id, 1),
        (last_id, 9),
    }
    assert (
        texts[0][overlaps[0, 0]["start"] : overlaps[0, 0]["end"]]
        == f"{BENCHMARK_ITEMS[0]}."
    )
    for i in range(5):
        expected = reference_score(words[i], re.findall(r"\w+", texts[i].lower()))
        assert (overlaps[i, i]["score"], overlaps[i, i]["similarity"]) == (
            expected,
            expected / 80,
        )

    flagged_df = with_contamination(docs, items).checkpoint()
    assert {
        doc_id: n for doc_id, n in collect_by_doc_id(flagged_df, "n_items").items() if n
    } == {0: 2, 1: 1, 2: 1, 3: 1, 4: 1, last_id: 3}
    assert collect_by_doc_id(flagged_df.filter("contaminated"), "item_id") == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        last_id: 0,
    }


def test_finds_all_passages_meeting_threshold_even_without_shared_trigram(spark):
    # The corrupted copies are synthetic test data.
    rng = Random(0)
    items = [
        *BENCHMARK_ITEMS[:2],
        prose(7, 12),
        prose(8, 3),
        " ".join([prose(9, 4)] * 5),
    ]
    words = [item.split() for item in items]
    texts = [
        " ".join("x" if pos % n == 0 else word for pos, word in enumerate(words[0], 1))
        for n in (2, 3)
    ]
    texts.append(" x ".join(words[1]))
    for _ in range(200):
        edit_weights = [rng.randint(2, 12), 1, 1, 1]
        texts.append(
            " ".join(
                rng.choices([word, "x", "", f"{word} x"], edit_weights)[0]
                for word in rng.choice(words)
            )
        )
    scores = {
        (d, i): reference_score(item, text.split())
        for d, text in enumerate(texts)
        for i, item in enumerate(words)
    }
    expected = {
        key: score
        for key, score in scores.items()
        if score >= MatchThresholds().required_score(len(words[key[1]]))
    }

    docs = documents(
        spark, [f"{prose(500, 150)} {text} {prose(501, 150)}" for text in texts]
    )
    overlaps = find_overlaps(docs, benchmark(spark, items)).collect()
    assert {
        (row["doc_id"], row["item_id"]): row["score"] for row in overlaps
    } == expected
    assert {(1, 0), (2, 1)} <= set(expected) and (0, 0) not in expected


def test_nearby_copies_are_each_reported_once_with_full_span(spark):
    text = " ".join(
        f"{BENCHMARK_ITEMS[0]} {prose(gap, gap)}" for gap in range(0, 300, 13)
    )
    spans = (
        find_overlaps(documents(spark, [text]), benchmark(spark, BENCHMARK_ITEMS))
        .select("start", "end")
        .collect()
    )
    assert sorted(map(tuple, spans)) == [
        match.span() for match in re.finditer(BENCHMARK_ITEMS[0], text)
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_detects_widespread_contamination_without_broadcast(spark):
    texts = [
        f"{prose(n, 30)} {replace_random_words(BENCHMARK_ITEMS[n % 2], n, 5) if n % 3 == 0 else ''}"
        for n in range(300)
    ]
    overlaps = find_overlaps(
        documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS), broadcast_bytes=0
    )
    assert sorted(map(tuple, overlaps.select("doc_id", "item_id").collect())) == [
        (n, n % 2) for n in range(0, 300, 3)
    ]


def test_short_items_match_whole_lines_by_default_and_inline_when_configured(spark):
    docs = documents(
        spark, ["He said yes, New York.", "Answer\nYES!\nnew york", "new old york"]
    )
    items = benchmark(spark, ["yes", "New York"])
    for thresholds, expected_doc_ids in (
        (MatchThresholds(), [1]),
        (MatchThresholds(phrase_words=1), [0, 1]),
    ):
        overlaps = (
            find_overlaps(docs, items, thresholds).select("doc_id", "item_id").collect()
        )
        assert sorted(overlaps) == [
            (doc_id, item_id) for doc_id in expected_doc_ids for item_id in (0, 1)
        ]


def test_overlaps_match_with_and_without_broadcast(spark, corpus):
    docs, items = (
        queries.read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    docs = docs.select("doc_id", "text").union(
        documents(spark, [(-1, "yes")] * 2).select("doc_id", "text")
    )
    items = items.union(benchmark(spark, ["yes", None]))
    assert_results_equal(
        find_overlaps(docs, items, broadcast_bytes=0), find_overlaps(docs, items)
    )


@pytest.fixture(scope="module")
def english(spark, data):
    """Return the corpus word surprisal and a tokenized sample of its long English texts."""
    docs = queries.read_table(spark, str(data / "sf0.1"), "documents")
    texts = sorted(
        {row["text"] for row in docs.filter("lang = 'en' AND n_chars > 3000").collect()}
    )
    return compute_word_surprisal(docs), [
        text.split()[:400] for text in Random(0).sample(texts, 200)
    ]


def build_seed_index(items, surprisal):
    return decontamination._SeedIndex(
        pa.array(range(len(items))),
        list(map(" ".join, items)),
        surprisal,
        MatchThresholds(),
    )


def test_long_items_yield_few_alignment_candidates_in_unrelated_texts(english):
    surprisal, texts = english
    passages = build_seed_index(texts[:100], surprisal)._passages(
        Words(list(map(" ".join, texts[100:])))
    )
    assert len({passage[:2] for passage in passages}) < 0.02 * 100**2


@pytest.mark.parametrize("edit_rate", [0.1, 0.3, 0.5])
def test_seed_index_has_high_recall_against_exhaustive_alignment(english, edit_rate):
    # The corrupted copies are synthetic, with random word substitutions, deletions and insertions.
    (surprisal, texts), rng, edit_weights = (
        english,
        Random(1),
        [3 - 3 * edit_rate, *[edit_rate] * 3],
    )
    items = [text[:40] for text in texts]
    copies = [
        " ".join(
            rng.choices([word, "x", "", f"{word} x"], edit_weights)[0] for word in item
        )
        for item in items * 3
    ]
    originals = [Words([" ".join(item)]).hashes for item in items * 3]
    scores = [
        align(original, Words([copy]).hashes)[0]
        for original, copy in zip(originals, copies)
    ]
    expected = {
        (n, n % len(items))
        for n, score in enumerate(scores)
        if score >= MatchThresholds().required_score(40)
    }
    overlaps = build_seed_index(items, surprisal).overlaps(
        pa.record_batch({"doc_id": range(len(copies)), "text": copies})
    )
    n_found = len(expected & set(zip(overlaps[0].to_pylist(), overlaps[1].to_pylist())))
    assert n_found >= 0.97 * len(expected) > 200


def test_decontamination_handles_duplicate_rows_and_empty_tables(spark):
    docs = documents(
        spark,
        [
            (1, BENCHMARK_ITEMS[0]),
            (1, BENCHMARK_ITEMS[0]),
            (2, prose(2, 40)),
            (None, "no id"),
        ],
    )
    assert set(
        collect_by_doc_id(
            drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS)), "text"
        )
    ) == {2, None}
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 4
    assert (
        with_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, corpus):
    def read_normalized_texts(table):
        return {
            row[0]: " ".join(row["text"].split())
            for row in queries.read_table(spark, corpus, table).collect()
        }

    items = read_normalized_texts("benchmark").values()
    expected = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    flagged = collect_by_doc_id(
        queries.benchmark_contamination(spark, corpus).filter("contaminated"),
        "similarity",
    )
    assert flagged == dict.fromkeys(expected, 1.0) and len(expected) > 10
