"""Test reports against hand-computed expected values, independently of their SQL. All data is synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from citydesk.demand import profile, territory, weather_effects
from citydesk.features.scaling import feature_statistics, monthly_drift
from citydesk.functions.weather import WEATHER_MEASURES
from citydesk.jobs.backlog import replay_backlog
from citydesk.models.evaluation import (
    alignment_summary,
    calibration,
    error_rates,
    align_scores,
)
from citydesk.operators.reshape import create_literal_table
from citydesk.sources.tables import Tables
from tests.support import append_input_file, make_request, rows

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


@pytest.fixture
def scored(spark):
    """Ten scored requests on a normal May day and ten on an extreme-heat June day; each day's first five are north."""
    return spark.range(20).selectExpr(
        "id AS request_id",
        f"if(id < 10, DATE '{MAY}', DATE '{JUNE}') AS opened_date",
        "if(id % 10 < 5, 'north', 'south') AS planning_area",
        "id % 2 = 0 AS delayed",
        "0 AS is_extreme_rain",
        "int(id >= 10) AS is_extreme_heat",
        "(10 - id % 10) / 16 AS priority_score",
        "priority_score AS p_delay",
        "id % 10 / 16 AS equity",
        "0D AS urgency",
        "0D AS context",
    )


def test_error_rates_and_calibration_match_expected_values(spark):
    records = [("m", 0, 0.75), ("m", 0, 0.25), ("m", 1, 0.5), ("m", 1, 1.0)]
    predictions = create_literal_table(
        spark, records, "model_name string, y_true int, y_proba double"
    )
    assert rows(error_rates(predictions, ["model_name"])) == [
        ("m", 4, 2, 0.5, 0.5, 0.125)
    ]
    brier_score = 0.875 / 4
    calibration_error = pytest.approx((0.25 + 3 * (0.75 - 2 / 3)) / 4)
    assert rows(calibration(predictions, bins=2)) == [
        ("m", 0, 1, 0.25, 0.0, brier_score, calibration_error),
        ("m", 1, 3, 0.75, 2 / 3, brier_score, calibration_error),
    ]


def test_drift_imputes_training_median_and_scales_by_training_stddev(spark):
    train_stats = feature_statistics(
        create_literal_table(spark, [(1.0,), (5.0,)], "x double"), ["x"]
    )
    test_df = create_literal_table(
        spark, [(MAY, 11.0), (MAY, None)], "day date, x double"
    ).withColumn("opened_at", F.col("day"))
    assert rows(monthly_drift(test_df, train_stats, ["x"])) == [
        (MAY, "x", 2, 0.5, 7.0, 2.0)
    ]


def test_districts_are_aggregated_by_name_into_equal_width_bins(spark, tmp_path):
    names = {"1": "a", "2": "b", "3": "b", "4": "c", "5": None}
    append_input_file(
        tmp_path,
        "districts",
        [{"district_id": key, "district": name} for key, name in names.items()],
    )
    counts = create_literal_table(
        spark,
        [("1", 2), ("2", 5), ("3", 7), ("5", 99)],
        "district_id string, n_requests bigint",
    )
    assert rows(
        territory.bin_districts_by_volume(counts, Tables(spark, tmp_path).districts)
    ) == [
        ("a", 2, 1, 2.0, 4.0),
        ("b", 12, 5, 10.0, 12.0),
        ("c", 0, 0, 0.0, 2.0),
    ]


def test_best_rain_window_matches_window_used_to_generate_demand(spark):
    rain = [n * 37 % 23 for n in range(30)]
    days = [MAY + timedelta(n) for n in range(30)]
    schema = ", ".join(
        ["weather_date date", *[f"{measure} double" for measure in WEATHER_MEASURES]]
    )
    weather = create_literal_table(
        spark, [(day, *[float(mm)] * 6) for day, mm in zip(days, rain)], schema
    )
    counts = [
        (day, "floods", sum(rain[max(n - 2, 0) : n + 1])) for n, day in enumerate(days)
    ]
    counts += [(day, "fires", 50 - mm) for day, mm in zip(days, rain)]
    series = create_literal_table(
        spark, counts, "demand_date date, request_type string, n_requests bigint"
    )
    assert rows(weather_effects.best_rain_windows(series, weather)) == [
        ("fires", 1, -1.0),
        ("floods", 3, 1.0),
    ]


def test_preview_deduplicates_requests_and_alignment_handles_thousands_of_models(
    spark, tmp_path
):
    append_input_file(
        tmp_path,
        "requests",
        [
            make_request(n, "2024-05-01 08:00", "2024-05-02 08:00")
            for n in (6, 1, 1, 1, 2, 3, 4, 5)
        ],
    )
    requests = Tables(spark, tmp_path).requests
    assert [row.request_id for row in profile.preview(requests).collect()] == [
        1,
        2,
        3,
        4,
        5,
    ]
    scores = spark.range(3000).selectExpr(
        "string(id) AS model_name", "explode(array(1L, 1L, 2L, 99L)) AS request_id"
    )
    summary = rows(alignment_summary(align_scores(scores, requests)))
    assert len(summary) == 3000 and {row[1:] for row in summary} == {
        (4, 1, 2, 0, 1, 4, False)
    }


def test_backlog_uses_midnight_snapshots_and_counts_first_selection_once(
    spark, tmp_path, store
):
    requests = [
        make_request(1, "2023-06-01 08:00", "2023-06-02 08:00"),
        make_request(2, "2024-04-25 00:00"),
        make_request(3, "2024-05-01 23:59", "2024-05-02 00:00"),
        make_request(4, "2024-05-01 08:00", "2024-05-01 23:59"),
        make_request(5, "2024-05-02 00:00", "2024-05-04 12:00"),
        make_request(6, "2024-05-03 08:00", "2024-05-01 08:00"),
    ]
    append_input_file(tmp_path, "requests", requests * 2)
    append_input_file(
        tmp_path,
        "weather",
        [{"weather_date": date(2023, 6, 1), "precipitation_sum": 1.0}],
    )
    append_input_file(
        tmp_path,
        "model_scores",
        [
            {"request_id": n, "model_name": "deployed", "y_proba": n / 10}
            for n in range(7)
        ],
    )
    daily_metrics = replay_backlog(
        Tables(spark, tmp_path), store, MAY, date(2024, 5, 4), budget_percent=50
    )
    assert [row[1:] for row in rows(daily_metrics)] == [
        (2, 0, 2, 1, 1.0, 1, 1),
        (2, 1, 2, 1, 1.0, 0, 0),
        (2, 1, 2, 1, 1.0, 0, 0),
        (1, 1, 1, 0, None, 0, 0),
    ]
