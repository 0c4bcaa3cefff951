import math
from datetime import date, datetime, timedelta
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from citydesk.functions import (
    dates,
    distributions,
    geo,
    numeric,
    outcome,
    parsing,
    text,
    weather,
)
from citydesk.functions.chance import random_fold


def evaluate(spark, expression, schema, inputs):
    """Evaluate the column expression on each input row and return the values."""
    records = [item if isinstance(item, tuple) else (item,) for item in inputs]
    return [
        row[0]
        for row in spark.createDataFrame(records, schema).select(expression).collect()
    ]


def check(spark, expression, schema, cases):
    assert evaluate(spark, expression, schema, list(cases)) == list(cases.values())


def test_resolution_sla_is_168_wall_clock_hours_across_dst_change(spark):
    opened = datetime(2024, 3, 5, 12)
    week = timedelta(days=7)
    durations = [
        week,
        week + timedelta(microseconds=1),
        timedelta(seconds=-1),
        timedelta(0),
    ]
    timestamps = [
        *[(opened, opened + duration) for duration in durations],
        (opened, None),
    ]
    schema = "opened_at timestamp_ntz, closed_at timestamp_ntz"
    assert evaluate(spark, outcome.resolved(), schema, timestamps) == [1, 0, 1, 1, None]
    assert evaluate(spark, outcome.days_to_close(), schema, timestamps) == [
        7.0,
        604800.000001 / 86400,
        -1 / 86400,
        0.0,
        None,
    ]


def test_split_is_assigned_only_to_closed_requests_in_study_years(spark):
    closed = datetime(2026, 1, 1)
    cases = {
        (datetime(2022, 12, 31, 23, 59, 59, 999999), closed): None,
        (datetime(2023, 1, 1), closed): "train",
        (datetime(2023, 12, 31, 23, 59, 59, 999999), closed): "train",
        (datetime(2024, 1, 1), closed): "test",
        (datetime(2024, 6, 1), None): None,
        (datetime(2025, 1, 1), closed): None,
    }
    check(
        spark,
        outcome.STUDY_YEARS.split(),
        "opened_at timestamp_ntz, closed_at timestamp_ntz",
        cases,
    )


def test_split_years_rejects_test_year_before_training_year():
    with pytest.raises(ValueError, match="must come after"):
        outcome.SplitYears(train=2024, test=2023)


def test_business_hours(spark):
    monday = datetime(2024, 1, 8)
    saturday = datetime(2024, 1, 13)
    cases = {
        monday.replace(hour=7, minute=59): 0,
        monday.replace(hour=8): 1,
        monday.replace(hour=17, minute=59): 1,
        monday.replace(hour=18): 0,
        saturday.replace(hour=10): 0,
    }
    check(
        spark,
        dates.time_parts(F.col("t"))["is_business_hours"],
        "t timestamp_ntz",
        cases,
    )


def test_epoch_micros_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 7),
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(9999, 12, 31, 0, 0, 0, 1),
    ]
    cases = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for ts in timestamps
    }
    check(spark, dates.to_epoch_micros(F.col("t")), "t timestamp_ntz", cases)


def test_map_extent_is_inclusive_and_city_bounds_are_exclusive(spark):
    points = [
        (-23.1, -43.5),
        (-23.2, -43.0),
        (-22.9, -43.5),
        (math.nan, -43.5),
        (-22.9, None),
    ]
    schema = "latitude double, longitude double"
    assert evaluate(
        spark, numeric.flag(geo.CITY_BOUNDS.contains()), schema, points
    ) == [0, 0, 1, 0, 0]
    assert evaluate(spark, numeric.flag(geo.MAP_EXTENT.contains()), schema, points) == [
        1,
        1,
        1,
        0,
        0,
    ]


def test_extreme_weather_thresholds_are_exclusive_and_nulls_are_not_flagged(spark):
    flags = F.array(*weather.extreme_flags(F.lit(20.0)).values())
    cases = {(20.0, 35.0): [0, 0], (20.1, 35.1): [1, 1], (None, None): [0, 0]}
    check(spark, flags, "precipitation_sum double, temp_max double", cases)


def test_complaint_matching_is_case_insensitive(spark):
    cases = {"RECLAMAÇÃO": 1, " uma reclamacao": 1, "Serviço": 0, "": 0, None: 0}
    check(spark, numeric.flag(text.is_complaint(F.col("c"))), "c string", cases)


# The malformed strings below are synthetic test data.
def test_timestamp_parsing_is_strict(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-1-1 10:00:00",
        "2024-01-01",
    ]
    invalid += [
        "2024-01-01 10:00:00\n",
        " 2024-01-01 10:00:00",
        "2024-01-01 10:00:00.5",
        "2024-01-01t10:00:00",
        "",
        None,
    ]
    check(
        spark,
        parsing.parse_time(F.col("t")),
        "t string",
        {**valid, **dict.fromkeys(invalid)},
    )


def test_date_parsing_accepts_optional_time(spark):
    day = date(2025, 2, 3)
    cases = {
        "2025-02-03": day,
        "2025-02-03T23:00:00": day,
        "2025-02-03 25:00:00": None,
        "20250203": None,
        "2025-13-01": None,
    }
    check(spark, parsing.parse_date_or_time(F.col("t")), "t string", cases)


def test_decimal_parsing_accepts_only_plain_notation(spark):
    invalid = [
        "-22,9",
        "NaN",
        "Infinity",
        "1e3",
        ".5",
        "5.",
        "-",
        "1.5d",
        "\t1",
        "١٢",
        "",
    ]
    check(
        spark,
        parsing.parse_decimal(F.col("t")),
        "t string",
        {"  -22.9 ": -22.9, "+7": 7.0, **dict.fromkeys(invalid)},
    )


def test_json_parsing_rejects_malformed_input_and_schema_mismatches(spark):
    invalid = [
        "[1, 2",
        "[1] trailing",
        "[1]}",
        "[1][2]",
        "[1,]",
        '["1"]',
        "[NaN]",
        '["NaN"]',
        "[true]",
        "{}",
        "",
        None,
    ]
    invalid += [
        '[1],"x":1',
        '[1],"complete":true} junk',
        'null,"document":[1]',
        "[1]]",
        "[1],[2]",
    ]
    cases = {" [1, 2.5, null]\n": [1.0, 2.5, None], "[]": [], **dict.fromkeys(invalid)}
    check(spark, parsing.parse_json(F.col("t"), "array<double>"), "t string", cases)


def test_normal_tail_and_quantile(spark):
    z_scores = [-1.0, 0.0, 1.96, 12.0]
    probabilities = [1e-6, 0.025, 0.5, 0.9981]
    tails = evaluate(
        spark, distributions.normal_upper_tail(F.col("x")), "x double", z_scores
    )
    quantiles = evaluate(
        spark, distributions.normal_quantile(F.col("x")), "x double", probabilities
    )
    assert tails == pytest.approx(
        [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores], rel=1e-12, abs=0
    )
    assert quantiles == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], abs=1e-10
    )


def test_correlation_p_values_match_closed_forms_for_small_samples(spark):
    p_value = distributions.correlation_p_value(F.col("r"), F.col("n"))
    schema = "r double, n long"
    cases = {
        (0.5, 3): 2 / 3,
        (-0.3, 4): 0.7,
        (0.0, 50): 1.0,
        (1.0, 9): 0.0,
        (0.999, 800): 0.0,
    }
    assert evaluate(spark, p_value, schema, cases) == pytest.approx(
        list(cases.values()), rel=1e-12, abs=0
    )
    assert evaluate(spark, p_value, schema, [(0.9, 2), (None, 9)]) == [None, None]


def test_random_folds_are_balanced_and_depend_on_seed(spark):
    folds = spark.range(50_000).select(
        random_fold("id", 5).alias("a"), random_fold("id", 5, seed=7).alias("b")
    )
    sizes = [row["count"] for row in folds.groupBy("a", "b").count().collect()]
    assert len(sizes) == 25
    assert all(abs(size - 2_000) < 200 for size in sizes)
