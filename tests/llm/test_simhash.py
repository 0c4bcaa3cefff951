import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from citydesk.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    components,
    documents,
    replace_random_words,
    prose,
)
from tests.support import clear_executor_storage


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(max_distance):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= max_distance


def test_simhash_query_matches_brute_force_after_executor_loss(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "One two THREE",
        "one  two\tthree",
        "a b c d e",
        "la " * 70_000,
    ]
    texts += [
        replace_random_words(prose(seed, 300), copy, copy % 4)
        for seed in range(8)
        for copy in range(8)
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = dict(enumerate(map(plain_fingerprint, texts)))
    result = queries.simhash_groups(spark, str(tmp_path))
    assert collect_by_doc_id(result, "fingerprint") == {
        doc_id: f"{value:016x}" for doc_id, value in expected.items()
    }
    clear_executor_storage(spark)
    assert collect_by_doc_id(result, "component_id") == components(
        expected, within_hamming_distance(4)
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(("distance", "part_size"), [(4, 16), (7, 100), (0, 4096)])
def test_components_are_complete_with_skewed_shards(spark, distance, part_size):
    rng, values = Random(distance), []
    for centre in [rng.getrandbits(64) for _ in range(3)]:
        values += [
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 7)))
            for _ in range(200)
        ]
    values += [0, 0x0101010100000000, 0x0101010101000000 << 4]
    signed = {
        doc_id: value - 2**64 * (value >= 2**63) for doc_id, value in enumerate(values)
    }
    fingerprints_df = spark.createDataFrame(
        signed.items(), "doc_id long, fingerprint long"
    ).checkpoint()
    actual = collect_by_doc_id(
        simhash.group_fingerprints(fingerprints_df, distance, part_size), "component_id"
    )
    assert actual == components(signed, within_hamming_distance(distance))


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**11])
@pytest.mark.parametrize("min_matches", range(1, 9))
def test_any_sufficient_set_of_positions_includes_an_anchor(
    min_matches, n_fingerprints
):
    anchors = simhash.choose_anchors(min_matches, n_fingerprints)
    assert all(
        any(set(anchor) < set(matches) for anchor in anchors)
        for matches in combinations(range(8), min_matches)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text, other, third = (prose(seed, 50) for seed in range(3))
    expected = [
        (3, text.upper(), "books"),
        (9, other, "web"),
        (9, third, "web"),
        (None, text, "web"),
    ]
    docs = documents(
        spark, [(5, text), (5, text), (3, text.upper()), (3, text.upper()), *expected]
    )
    deduplicated_df = simhash.drop_near_duplicates(
        docs.selectExpr("*", "map(1, 2) AS unsortable")
    )
    assert deduplicated_df.columns == [*docs.columns, "unsortable"]
    assert Counter(row[:3] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_table_has_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
