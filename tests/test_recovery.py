"""Test that results can be recomputed after all executor storage is lost."""

import pytest

from citydesk.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    priority,
    priority_sql,
)
from tests.support import assert_results_equal, clear_executor_storage, sql


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (features.lookback_counts, features_sql.LOOKBACK_COUNTS),
        (evaluation.roc_pr_curves, evaluation_sql.ROC_PR_CURVES),
        (priority.cumulative_gain, priority_sql.CUMULATIVE_GAIN),
    ],
    ids=["lookback", "curves", "gain"],
)
def test_ordered_results_are_recoverable_after_executor_storage_loss(
    spark, sample, query, statement
):
    result = query(spark, sample.folder)
    result.toArrow()
    clear_executor_storage(spark)
    assert_results_equal(result, sql(sample.folder, statement))
