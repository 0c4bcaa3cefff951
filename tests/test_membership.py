"""Test semi and anti joins against key sets using the broadcast, prefilter and shuffle-only strategies."""

import pytest

from citydesk.operators import lookup
from citydesk.operators.membership import KeySet, deduplicate_by_key
from citydesk.plans import ingestion, ingestion_sql
from tests.support import assert_results_equal, physical_plan, count_shuffled_rows, sql


@pytest.mark.parametrize(
    "limit", [10**9, 20_000, 100], ids=["broadcast", "filtered", "shuffled"]
)
def test_key_set_matches_native_joins_for_every_strategy(
    spark, like_a_cluster, monkeypatch, limit
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", limit)
    facts = spark.range(9000).selectExpr(
        "id", "string(id % 2) AS b", "nullif(int(if(id % 3 = 0, 0, id)), 7) AS a"
    )
    keys = spark.range(0, 12_000, 7).selectExpr(
        "nullif(id, 7) AS a", "string(id % 3) AS b"
    )
    keys = keys.union(keys)
    key_set = KeySet(keys)
    for result, how in (
        (key_set.matching(facts), "left_semi"),
        (key_set.missing(facts), "left_anti"),
    ):
        assert_results_equal(
            result, facts.join(keys, ["a", "b"], how).select(*facts.columns)
        )


def test_prefilter_avoids_shuffling_most_unmatched_rows(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 20_000)
    facts = spark.range(100_000).selectExpr("-id AS key")
    keys = spark.range(0, 100_000, 50).selectExpr("-id AS key")
    key_set = KeySet(keys)
    for result in (key_set.matching(facts), key_set.missing(facts)):
        assert 2 * 2000 <= count_shuffled_rows(result) < 2 * 2000 + 0.01 * 98_000


def test_merge_matches_sql_when_feed_exceeds_broadcast_limit(
    spark, small_sample, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 2000)
    merged = ingestion.merge_request_feed(spark, small_sample.folder)
    assert "_word_0" in physical_plan(merged)
    assert_results_equal(
        merged, sql(small_sample.folder, ingestion_sql.MERGE_REQUEST_FEED)
    )


@pytest.mark.parametrize("limit", [10**9, 100], ids=["few repeats", "many repeats"])
def test_deduplicates_by_key_and_materializes_only_with_many_duplicates(
    spark, monkeypatch, tmp_path, limit
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", limit)
    distinct_df = spark.range(500).selectExpr(
        "string(id % 7) AS note", "nullif(id, 50) AS key"
    )
    distinct_df.union(distinct_df.filter("coalesce(key, 0) % 50 = 0")).write.parquet(
        str(tmp_path / "delivered")
    )
    deduplicated_df = deduplicate_by_key(
        spark.read.parquet(str(tmp_path / "delivered")), "key"
    )
    assert_results_equal(deduplicated_df, distinct_df)
    assert any("/delivered/" in path for path in deduplicated_df.inputFiles()) == (
        limit > 100
    )
    assert "hashpartitioning" not in physical_plan(deduplicated_df)
