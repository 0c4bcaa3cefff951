import re
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citydesk.llm import tables
from citydesk.llm.batches import slice_by_weight
from citydesk.llm.components import LINKS_SCHEMA, connected_components, spanning_links
from citydesk.llm.perfect_hash import PerfectHash
from citydesk.llm.tables import (
    skew_aware_join,
    salted_join,
    stored,
    without,
    working_tables,
)
from citydesk.llm.words import Words
from tests.llm.support import components
from tests.support import assert_results_equal, clear_executor_storage


@given(st.lists(st.text("abAB1é É.,\n", max_size=30), max_size=5))
@settings(deadline=None)
def test_word_hashes_match_iff_words_match_ignoring_case(texts):
    words = Words(texts)
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )
    text_ids, _, _, starts, ends = words.lines()
    assert [texts[t][s:e] for t, s, e in zip(text_ids, starts, ends)] == [
        line for t in texts for line in t.split("\n")
    ]


def test_ideographs_are_separate_words_and_extents_include_trailing_punctuation():
    words = Words(["", "😀 日本abc, (de). f"])
    assert words.offsets.tolist() == [0, 0, 5]
    assert np.concatenate(
        words.extents(np.array([1]), np.array([1]), np.array([4]))
    ).tolist() == [3, 14]


@given(st.lists(st.integers(0, 20), max_size=30))
def test_slices_cover_input_and_only_singletons_exceed_weight_limit(weights):
    spans = [weights[span] for span in slice_by_weight(np.array(weights, np.int64), 10)]
    assert sum(spans, []) == weights
    assert all(sum(span) <= 10 or len(span) == 1 for span in spans)


@given(st.sets(st.tuples(st.integers(-8, 8), st.integers(-8, 8)), max_size=20))
def test_spanning_links_point_to_smallest_node_in_component(links):
    nodes = {node: node for link in links for node in link}
    expected = components(nodes, lambda a, b: (a, b) in links or (b, a) in links)
    actual = spanning_links(*np.array(list(links), np.int64).reshape(-1, 2).T)
    assert dict(zip(*actual)) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_connected_components_handles_chain_and_star_graphs_across_tasks(spark):
    chain = Random(1).sample(range(60), 60)
    links = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(100, 200)],
        (7, 7),
        (-(2**63), 2**63 - 1),
    ]
    with working_tables(spark) as materialize:
        actual = connected_components(
            spark.createDataFrame(links, LINKS_SCHEMA), materialize, links_per_task=50
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        zip(*spanning_links(*np.array(links).T))
    )


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as materialize:
        path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert path.exists()
    assert not path.parents[1].exists() and path.parents[2].exists()


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_splits_hot_key_across_partitions(spark, monkeypatch, how):
    monkeypatch.setattr(tables, "ROWS_PER_LANE", 200)
    skewed_df = spark.range(9000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS node", "7 AS _lane"
    )
    lookup_df = stored(spark.range(0, 9000, 2).selectExpr("id AS node", "-id AS root"))
    joined = skew_aware_join(skewed_df, lookup_df, "node", how)
    assignments = joined.select("node", F.spark_partition_id().alias("task")).toPandas()
    assert assignments.task[assignments.node == 0].value_counts().max() < 1500
    clear_executor_storage(spark)
    assert_results_equal(joined, skewed_df.join(lookup_df, "node", how))


@pytest.mark.usefixtures("like_a_cluster")
def test_salted_join_splits_hot_key_from_single_input_partition(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_LANE", 200)
    skewed_df = spark.range(9000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) AS node", "id AS cell"
    )
    lookup_df = stored(spark.range(9000).selectExpr("id AS node", "string(id) AS text"))
    joined = salted_join(skewed_df, lookup_df, "node", "inner", F.xxhash64("cell"))
    assignments = joined.select("node", F.spark_partition_id().alias("task")).toPandas()
    assert assignments.task[assignments.node == 0].value_counts().max() < 1500
    assert_results_equal(joined, skewed_df.join(lookup_df, "node"))


@pytest.mark.usefixtures("nothing_is_small")
def test_anti_join_keeps_hot_and_null_ids_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_LANE", 200)
    doc_id_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS doc_id"
    docs = spark.range(9000, numPartitions=24).selectExpr("7 AS _key", doc_id_expr)
    filtered = without(docs, stored(spark.range(0, 9000, 2).toDF("doc_id")))
    assignments = filtered.select(
        "doc_id", F.spark_partition_id().alias("task")
    ).toPandas()
    assert assignments.value_counts(dropna=False).max() < 1500
    assert filtered.columns == docs.columns
    assert_results_equal(filtered, docs.where("doc_id IS NULL OR doc_id % 2 = 1"))


@pytest.mark.parametrize("n", [1, 2, 63, 50_000])
def test_perfect_hash_maps_keys_to_contiguous_slots(n):
    high, low = np.random.default_rng(n).integers(0, 2**64, (2, n), np.uint64)
    high[: n // 2] = high[0]
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(n))
    assert perfect_hash.words.size * 64 <= 4 * n + 512
