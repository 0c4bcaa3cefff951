"""Tests for the quarterly weight review and borough lists. Results are also checked against reference SQL elsewhere."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from citydesk.jobs.reviews import brief_boroughs, review_weights, load_quarter_weights
from citydesk.operators.reshape import create_literal_table
from citydesk.priority.reviews import select_best_scenario, with_main_reason
from citydesk.priority.score import DEFAULT_WEIGHTS, Weights
from tests.support import rows


def test_scenarios_rank_by_coverage_then_hits_then_distance_from_base_weights():
    scenario = Row("n_areas", "hits", "component", "weight_percent")
    ranked_scenarios = [
        scenario(5, 8, "context", 60),
        scenario(5, 7, "context", 15),
        scenario(5, 7, "p_delay", 35),
        scenario(5, 7, "p_delay", 45),
        scenario(5, 7, "urgency", 15),
        scenario(4, 9, "p_delay", 40),
    ]
    for offset, expected in enumerate(ranked_scenarios):
        assert (
            select_best_scenario(ranked_scenarios[offset:][::-1], DEFAULT_WEIGHTS)
            == expected
        )


def test_weight_review_ignores_future_outcomes_and_rerun_adds_no_duplicates(
    small_sample, store
):
    first_half_df = small_sample.requests.filter("opened_at < '2024-07-01'")
    quarter_start = date(2024, 4, 1)
    first_run = sorted(
        review_weights(small_sample.replacing(requests=first_half_df), store).collect()
    )
    weights = load_quarter_weights(store, quarter_start)
    assert (
        first_run[0].n_review == 0
        and load_quarter_weights(store, first_run[0].quarter_start)
        == DEFAULT_WEIGHTS
        != weights
    )

    delayed_closed_at = F.expr(
        "if(opened_at >= '2024-03-25', closed_at + INTERVAL 99 DAYS, closed_at)"
    )
    revised_tables = small_sample.replacing(
        requests=first_half_df.withColumn("closed_at", delayed_closed_at)
    )
    rerun = sorted(review_weights(revised_tables, store).collect())
    assert (
        load_quarter_weights(store, quarter_start) == weights
        and rerun[1].review_hits == first_run[1].review_hits
    )
    assert (
        rerun[1].hits
        == store.bundle(f"quarter={quarter_start}").read("selection").count()
        == first_run[1].n_scored // 5
    )


def test_main_reason_is_first_component_with_largest_contribution(spark):
    records = [
        (1, 0.5, 1.0, 0.0, 0.0),
        (2, 0.0, 0.0, 0.0, 0.0),
        (3, 0.0, 0.25, 0.0, 1.0),
    ]
    queue = create_literal_table(
        spark,
        records,
        "id int, p_delay double, urgency double, equity double, context double",
    )
    reasons_df = with_main_reason(queue, DEFAULT_WEIGHTS, {"p_delay": "Risk"}).select(
        "id", "reason", "main_share"
    )
    assert rows(reasons_df) == [
        (1, "Risk", 0.5),
        (2, "Risk", None),
        (3, "context", pytest.approx(0.75)),
    ]


def test_writes_one_rank_sorted_partition_per_borough_for_edge_case_names(
    small_sample, store
):
    store.write("borough_lists", small_sample.districts)
    names = ["", None, "unknown", "São/..", "sÃo/.."]
    districts = small_sample.districts.withColumn(
        "borough", F.lit(names)[F.pmod(F.hash("district_id"), F.lit(5))]
    )
    borough_lists = brief_boroughs(
        small_sample.replacing(districts=districts), store, label_length=3
    )
    assert borough_lists.agg(F.max(F.length("subtype_label"))).first()[0] == 3

    row_counts = {}
    for folder in Path(store.path("borough_lists")).glob("list=*"):
        records = [
            row
            for file in sorted(folder.glob("*.parquet"))
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        [borough] = {row["borough"] for row in records}
        assert [row["borough_rank"] for row in records] == list(
            range(1, len(records) + 1)
        )
        row_counts[borough] = len(records)
    assert row_counts == dict(rows(borough_lists.groupBy("borough").count())) and set(
        row_counts
    ) == set(names) - {None}
