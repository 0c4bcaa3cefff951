"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from citydesk.features.encoding import ENCODED_COLUMNS, CategoryRates
from citydesk.operators import lookup
from citydesk.plans import demand, evaluation, features, territory
from citydesk.sources.store import Store
from tests.support import assert_results_equal, physical_plan


def find_table_scans(table: str, plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.search(rf"Location: .*/{table}\.parquet", node)
    ]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (demand.daily_demand, "partition_date:date"),
        (territory.area_density, "district_id:string"),
        (territory.geo_density_grid, "latitude:double,longitude:double"),
    ],
)
def test_count_queries_scan_requests_once_with_column_pruning(
    spark, small_sample, query, columns
):
    plan = physical_plan(query(spark, small_sample.folder))
    [scan] = find_table_scans("requests", plan)
    assert f"ReadSchema: struct<{columns}>" in scan
    assert "geometry" not in plan


def test_holdout_year_filter_is_pushed_down(spark, small_sample):
    [scan] = find_table_scans(
        "requests",
        physical_plan(evaluation.confusion_counts(spark, small_sample.folder)),
    )
    assert "GreaterThanOrEqual(opened_at,2024-01-01" in scan


@pytest.mark.usefixtures("like_a_cluster")
def test_lookups_are_broadcast_only_within_size_limit(spark, small_sample, monkeypatch):
    broadcast_df = features.encode_new_requests(spark, small_sample.folder)
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 100)
    shuffled_df = features.encode_new_requests(spark, small_sample.folder)
    assert "SortMergeJoin" not in physical_plan(broadcast_df)
    assert "Broadcast" not in physical_plan(shuffled_df)
    assert_results_equal(shuffled_df, broadcast_df)


def test_only_high_cardinality_lookup_is_shuffled_and_uses_skew_join(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    for conf_key in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{conf_key}", "10k")
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 100_000)
    category_exprs = {column: "id % 5" for column in ENCODED_COLUMNS} | {
        "subtype": "if(id % 4 = 0, id, -1)"
    }
    columns = [f"string({expr}) AS {column}" for column, expr in category_exprs.items()]
    train_df = session.range(40_000, numPartitions=8).selectExpr(
        "id AS request_id", "int(id % 2) AS resolved", *columns
    )

    encoded_df = CategoryRates.fit(train_df, Store.scratch(session)).encode(train_df)
    assert encoded_df.toArrow().num_rows == 40_000
    final_plan = physical_plan(encoded_df).split("== Initial Plan ==")[0]
    assert (
        final_plan.count("BroadcastHashJoin"),
        final_plan.count("SortMergeJoin"),
        final_plan.count("skew=true"),
    ) == (6, 1, 1)
