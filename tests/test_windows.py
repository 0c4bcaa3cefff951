import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from citydesk.operators import windows
from citydesk.operators.windows import rolling_aggregate, with_lookback_counts
from tests.support import to_pandas, rows, count_shuffled_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

START = datetime(2024, 3, 1)
WEEK = timedelta(days=7)


def compute_lookback_counts(spark, events):
    events_df = spark.createDataFrame(
        [(event_id, *event) for event_id, event in enumerate(events)],
        "id int, at timestamp_ntz, a string, b string",
    )
    return with_lookback_counts(
        events_df, "id", "at", {"same_a": F.col("a"), "same_b": F.col("b")}, WEEK
    )


def test_rolling_mean_is_null_for_incomplete_windows(spark):
    series_df = spark.createDataFrame(
        [(1, 1), (2, 2), (3, 3), (4, 4), (5, None)], "day int, x int"
    )
    mean_cols = [
        rolling_aggregate(F.avg, "x", 3, Window.orderBy("day"), include_current).alias(
            str(include_current)
        )
        for include_current in (True, False)
    ]
    assert rows(series_df.select("day", *mean_cols)) == [
        (1, None, None),
        (2, None, None),
        (3, 2, None),
        (4, 3, 2),
        (5, None, 3),
    ]


def test_lookback_window_includes_start_and_excludes_current_timestamp(spark):
    offsets_by_key = {"A": [0, 0, 86_400, 604_800, 604_801], "B": [86_400, 172_800]}
    events = [
        (START + timedelta(seconds=offset), key, "all")
        for key, offsets in offsets_by_key.items()
        for offset in offsets
    ]
    assert [row[-2] for row in rows(compute_lookback_counts(spark, events))] == [
        0,
        0,
        2,
        3,
        2,
        0,
        1,
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_lookback_counts_match_brute_force(spark, seed):
    rng = random.Random(seed)
    hot_timestamp = START + timedelta(days=9, hours=2.5)
    boundary_timestamps = [
        hot_timestamp + weeks * WEEK + timedelta(microseconds=offset)
        for weeks in (-1, 0, 1)
        for offset in (-1, 0, 1)
    ]

    def sample_timestamp():
        return rng.choice(
            [
                hot_timestamp,
                rng.choice(boundary_timestamps),
                START + timedelta(hours=rng.randrange(1_000)),
            ]
        )

    events = [
        (
            sample_timestamp(),
            rng.choice(["hot", "hot", "Hot", "", None]),
            rng.choice("xyz"),
        )
        for _ in range(700)
    ]
    events += [
        (datetime(1900, 1, 1), "hot", "x"),
        (datetime(9999, 12, 31, 0, 0, 0, 1), "hot", None),
    ]
    expected = [
        tuple(
            sum(
                other[key_index] == event[key_index]
                and event[0] - WEEK <= other[0] < event[0]
                for other in events
            )
            for key_index in (1, 2)
        )
        for event in events
    ]
    assert [
        row[-2:] for row in rows(compute_lookback_counts(spark, events))
    ] == expected


def test_hot_key_at_single_timestamp_is_split_across_partitions(spark):
    events = [(START, "hot", "hot")] * 10 + [
        (START + timedelta(days=1), "hot", "hot")
    ] * 6_000
    counts_pdf = to_pandas(
        compute_lookback_counts(spark, events).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert counts_pdf.same_a.value_counts().to_dict() == {10: 6_000, 0: 10}
    assert counts_pdf.task.value_counts().max() < 2_000


def test_events_per_task_are_bounded_with_single_input_partition(spark, monkeypatch):
    monkeypatch.setattr(windows, "EVENTS_PER_TASK", 500, raising=False)
    hourly_ts_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, id) AS at"
    events_df = spark.range(4_000, numPartitions=1).selectExpr("id", hourly_ts_expr)
    counts_df = with_lookback_counts(
        events_df, "id", "at", {"same": F.col("id") % 2}, WEEK
    )
    counts_pdf = to_pandas(counts_df.withColumn("task", F.spark_partition_id()))
    assert (
        len(counts_pdf) == 4_000
        and (counts_pdf.same == (counts_pdf.id // 2).clip(upper=84)).all()
    )
    assert counts_pdf.task.value_counts().max() < 750


@pytest.mark.parametrize("bytes_at_once", [1, 2**24])
def test_lookback_shuffles_batches_instead_of_individual_rows(
    spark, monkeypatch, bytes_at_once
):
    monkeypatch.setattr(windows, "BYTES_AT_ONCE", bytes_at_once, raising=False)
    hourly_ts_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, id) AS at"
    events_df = spark.range(24_000, numPartitions=2).selectExpr(
        "id", hourly_ts_expr, "nullif(string(id % 3), '0') AS note"
    )
    counts_df = with_lookback_counts(
        events_df, "id", "at", {"same": F.col("id") % 2}, WEEK
    )
    assert count_shuffled_rows(counts_df) < 200
    counts_pdf = to_pandas(counts_df)
    assert (
        len(counts_pdf) == 24_000
        and (counts_pdf.same == (counts_pdf.id // 2).clip(upper=84)).all()
    )
    assert (counts_pdf.note.isna() == (counts_pdf.id % 3 == 0)).all()


def test_empty_input_returns_no_rows(spark):
    assert compute_lookback_counts(spark, []).collect() == []


def test_output_filter_does_not_affect_lookback_counts(spark):
    hourly_ts_expr = "if(id = 1000, NULL, TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, id)) AS at"
    events_df = spark.range(1_001, numPartitions=3).selectExpr("id", hourly_ts_expr)
    counts_df = with_lookback_counts(
        events_df,
        "id",
        "at",
        {"same": F.col("id") % 2},
        WEEK,
        F.col("id") % 50 == 0,
        True,
    )
    assert rows(counts_df.select("id", "same")) == [
        *[(event_id, min(event_id // 2, 84)) for event_id in range(0, 1_000, 50)],
        (1_000, 0),
    ]
