import pytest
from pyspark.sql import functions as F

from citydesk.llm import buckets
from citydesk.llm.minhash import MinHash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    components,
    documents,
    replace_random_words,
    jaccard,
    prose,
    shingle_set,
)


def reference_clusters(texts):
    return components(
        dict(enumerate(map(shingle_set, texts))),
        lambda left, right: jaccard(left, right) >= 0.8,
    )


@pytest.mark.parametrize(
    "settings",
    [MinHash(), MinHash(permutations=64), MinHash(threshold=0.5, recall=0.99)],
)
def test_lsh_banding_meets_target_recall_within_permutation_budget(settings):
    n_bands, rows_per_band = settings.banding
    assert n_bands * rows_per_band <= settings.permutations
    assert 1 - (1 - settings.threshold**rows_per_band) ** n_bands >= settings.recall


def test_signature_similarity_estimates_jaccard(spark):
    base, minhash = prose(1, 600), MinHash()
    pairs = [
        (base, replace_random_words(base, n, n)) for n in (0, 3, 10, 30, 80, 600)
    ] + [(None, ""), ("A, b", "a b"), ("", "a")]
    signatures_df = spark.createDataFrame(pairs, "a string, b string").withColumns(
        {"x": minhash.signature("a"), "y": minhash.signature("b")}
    )
    for a, b, estimate in signatures_df.select(
        "a", "b", minhash.likeness(F.col("x"), F.col("y"))
    ).collect():
        exact = jaccard(shingle_set(a), shingle_set(b))
        assert estimate == pytest.approx(
            exact, abs=3.5 * (exact * (1 - exact) / 128) ** 0.5
        )


def test_clusters_match_exact_pairwise_jaccard(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(99, 60_000),
        replace_random_words(prose(99, 60_000), 1, 100),
    ]
    texts += [
        replace_random_words(prose(seed, 200), n_edits, n_edits)
        for seed in range(10)
        for n_edits in range(8)
    ]
    # Boundary cases: one pair exactly at the similarity threshold and one pair a word below it.
    texts += [prose(50, 14), prose(50, 12), prose(51, 14), prose(51, 11)]
    docs = documents(spark, [*enumerate(texts), (20, texts[20]), (None, texts[20])])
    result = MinHash().with_classes(docs)
    assert result.count() == len(texts) + 2
    assert collect_by_doc_id(result, "class_id") == {
        **reference_clusters(texts),
        None: None,
    }


@pytest.mark.usefixtures("nothing_is_small")
def test_finds_all_near_duplicates_among_many_less_similar_texts(spark):
    variants = [replace_random_words(prose(0, 150), seed, 4) for seed in range(120)]
    texts = [
        *variants,
        *[
            replace_random_words(text, 1000 + seed, 1)
            for seed, text in enumerate(variants[:40])
        ],
        *[variants[0]] * 80,
    ]
    expected = reference_clusters(texts)
    assert 60 < len(set(expected.values())) <= 120
    assert (
        collect_by_doc_id(
            MinHash(part_size=8).with_classes(documents(spark, texts)), "class_id"
        )
        == expected
    )


def test_clustering_scales_linearly_for_pages_sharing_a_template(spark, monkeypatch):
    remaining_cells = buckets._remaining_cells
    row_counts = []

    def remaining_cells_spy(*args):
        cells = remaining_cells(*args)
        row_counts.append(cells.count())
        return cells

    monkeypatch.setattr(buckets, "_remaining_cells", remaining_cells_spy)
    for n_pages in (300, 600):
        # The last three pages have so little unique text that they are near-duplicates of each other.
        texts = [
            f"{prose(0, 160)} {prose(1 + n, 41 if n < n_pages - 3 else 19)}"
            for n in range(n_pages)
        ]
        texts += [
            replace_random_words(text, seed, 1)
            for seed, text in enumerate(texts[: n_pages // 10])
        ]
        assert collect_by_doc_id(
            MinHash(part_size=4).with_classes(documents(spark, texts)), "class_id"
        ) == reference_clusters(texts)
    assert row_counts[1] < 2.5 * row_counts[0]


def test_empty_input_returns_no_clusters(spark):
    assert MinHash().with_classes(documents(spark, [])).collect() == []
