"""Test the triage queue after merging the change feed, and the saved pipeline that scores it."""

import numpy as np
import pytest
from pyspark.ml import Pipeline

from citydesk.features.stages import RateEncoder
from citydesk.features.state import feature_pipeline
from citydesk.jobs import feed_triage
from citydesk.jobs.features import build_features
from citydesk.operators.reshape import create_literal_table
from citydesk.plans import features_sql, ingestion_sql
from citydesk.plans.shared_sql import min_max_scale_sql
from citydesk.priority.reviews import compare_queues
from citydesk.priority.score import Weights
from citydesk.sources.store import Store
from tests.support import assert_results_equal, copy_tables, to_pandas, rows, sql

MERGED_REQUESTS_SQL = f"SELECT * EXCLUDE (feed_id, merge_action) FROM ({ingestion_sql.MERGE_REQUEST_FEED})"


@pytest.fixture(scope="module")
def run(spark, small_sample):
    store = Store.scratch(spark)
    return store, feed_triage.triage_feed(small_sample, store)


def test_updated_queue_ranks_merged_open_requests_using_snapshot_rates(
    small_sample, run, tmp_path
):
    changes = run[1]
    merged_dir = copy_tables(
        small_sample.folder, tmp_path, requests=MERGED_REQUESTS_SQL
    )
    is_open = "request_id IN (SELECT request_id FROM requests WHERE closed_at IS NULL)"
    lookback_counts = sql(
        merged_dir, f"SELECT * FROM ({features_sql.LOOKBACK_COUNTS}) WHERE {is_open}"
    )
    assert_results_equal(
        changes.where("is_open").select(*lookback_counts.column_names), lookback_counts
    )
    previously_open_ids = sql(
        small_sample.folder, f"SELECT DISTINCT request_id FROM requests WHERE {is_open}"
    )
    assert_results_equal(
        changes.where("was_open").select("request_id"), previously_open_ids
    )
    urgency_sql = f"""
        WITH rates AS (SELECT * FROM ({features_sql.CATEGORY_ENCODINGS}) WHERE column_name = 'subtype')
        SELECT request_id, {min_max_scale_sql("1 - coalesce(encoded, (SELECT max(prior) FROM rates))")} AS urgency
        FROM ({MERGED_REQUESTS_SQL}) LEFT JOIN rates ON category_value = coalesce(subtype, 'unknown') WHERE closed_at IS NULL"""
    assert_results_equal(
        changes.where("is_open").select("request_id", "urgency"),
        sql(small_sample.folder, urgency_sql),
    )

    queue = to_pandas(changes.where("is_open")).sort_values("priority_rank")
    weighted_sum = (
        0.40 * (1 - queue.y_proba)
        + 0.20 * queue.urgency
        + 0.25 * queue.equity
        + 0.15 * queue.context
    )
    np.testing.assert_allclose(
        queue.priority_score,
        (weighted_sum - weighted_sum.min()) / (weighted_sum.max() - weighted_sum.min()),
        atol=1e-9,
    )
    assert queue.priority_score.is_monotonic_decreasing
    assert queue.selected.tolist() == [
        rank < len(queue) // 5 for rank in range(len(queue))
    ]


def test_interrupted_ranking_publishes_nothing_and_rerun_skips_completed_stages(
    small_sample, run, monkeypatch
):
    store, changes = run

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feed_triage, "rank_open_requests", raise_interrupted)
        feed_triage.triage_feed(small_sample, store, Weights(1, 0, 0, 0))
    assert len(list(store.child("ranking").versions("queues"))) == 1
    assert_results_equal(
        feed_triage.triage_feed(small_sample, store), changes, tolerance=0
    )
    assert [
        len(list(store.child(stage).versions("completed")))
        for stage in ("merge", "model", "features")
    ] == [1] * 3


def test_compare_queues_labels_each_selection_transition(spark):
    schema = "request_id bigint, priority_rank bigint, selected boolean"
    previous = create_literal_table(
        spark, [(n, n, n <= 3) for n in range(1, 7)], schema
    )
    current = create_literal_table(
        spark,
        [(7, 1, True), (4, 2, True), (1, 3, True), (2, 4, False), (5, 5, False)],
        schema,
    )
    assert rows(compare_queues(previous, current)) == [
        (1, True, True, 1, 3, True, True, "stayed"),
        (2, True, True, 2, 4, True, False, "displaced"),
        (3, True, False, 3, None, True, False, "closed"),
        (4, True, True, 4, 2, False, True, "entered"),
        (5, True, True, 5, 5, False, False, None),
        (6, True, False, 6, None, False, False, None),
        (7, False, True, None, 1, False, True, "entered"),
    ]


def test_stages_accept_param_maps_and_preserve_params_when_saved(spark, store):
    records = [
        (1, "a", 1, True),
        (2, "a", 1, True),
        (3, "b", 0, True),
        (4, "b", 1, False),
    ]
    requests = create_literal_table(
        spark, records, "request_id bigint, agency string, resolved int, known boolean"
    )
    encoder = RateEncoder(inputCols=["agency"], trainingCol="known")
    store.write_model(
        "fitted", Pipeline(stages=[encoder]).fit(requests, {encoder.smoothing: 1.0})
    )
    encoded = store.read_model("fitted").transform(requests).where("NOT known").first()
    assert (encoded.fold, encoded.agency_encoded) == (
        None,
        pytest.approx((0 + 2 / 3) / (1 + 1)),
    )

    feature_pipeline(seed=7).save(f"{store.root}/unfitted")
    assert Pipeline.load(f"{store.root}/unfitted").getStages()[0].getSeed() == 7
