"""Test that predictions are joined to requests in partitions of bounded size."""

from pyspark.sql import functions as F

from citydesk.models import evaluation
from tests.support import to_pandas, rows


def test_alignment_bounds_partition_size_and_ignores_duplicate_requests(
    spark, monkeypatch
):
    monkeypatch.setattr(evaluation, "IDS_PER_TASK", 500, raising=False)
    opened_at_expr = (
        "make_timestamp_ntz(int(2023 + id % 2), 5, 1, 0, 0, 0) AS opened_at"
    )
    requests = spark.range(2_000).selectExpr(
        "id % 1000 AS request_id", opened_at_expr, "opened_at AS closed_at"
    )
    scores = spark.range(1_600).selectExpr(
        "if(id < 1500, 'a', 'b') AS model_name", "id % 1200 AS request_id"
    )
    aligned_df = evaluation.align_scores(scores, requests)
    expected = [
        ("a", 1500, 300, 500, 500, 200, 0, False),
        ("b", 100, 0, 50, 50, 0, 450, False),
    ]
    assert rows(evaluation.alignment_summary(aligned_df)) == expected
    assert (
        to_pandas(aligned_df.withColumn("task", F.spark_partition_id()))
        .task.value_counts()
        .max()
        < 500
    )
