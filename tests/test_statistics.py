import math
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citydesk.functions.rank_sums import exact_tail
from citydesk.operators.statistics import correlate, mann_whitney, normal_scores
from citydesk.plans import demand, demand_sql
from tests.support import assert_results_equal, roc_auc, rows, sql


def brute_force_mann_whitney(
    control: list[int], other: list[int]
) -> tuple[float, float]:
    """Return the U statistic and its two-sided p-value by enumerating all group assignments."""
    values = np.array([*control, *other])
    # Sum the signs of each value's pairwise differences. Within-sample pairs cancel, so a sample totals 2 * (U - E[U]).
    sign_sums = np.sign(values[:, None] - values).sum(axis=1).tolist()
    observed = sum(sign_sums[: len(control)])
    subsets = combinations(sign_sums, min(len(control), len(other)))
    n_extreme = sum(abs(sum(subset)) >= abs(observed) for subset in subsets)
    return (len(control) * len(other) + observed) / 2, n_extreme / math.comb(
        len(values), len(other)
    )


def test_correlations_with_ties_nulls_and_degenerate_series(spark):
    series = {
        "tied": [(1, 1), (2, 3), (2, 2), (4, 4), (None, 9), (0, None)],
        "line": [(1, 0.9), (2, 0.6), (3, 0.3)],
        "flat": [(1, 0.1), (2, 0.1), (3, 0.1)],
        "two": [(1, 1), (2, 5)],
        "none": [(None, 1)],
    }
    records = [
        (name, x, y if y is None else float(y))
        for name, pairs in series.items()
        for x, y in pairs
    ]
    df = spark.createDataFrame(records, "name string, x int, y double")
    result = {row.name: row for row in correlate(df, "x", "y", ["name"]).collect()}
    assert (result["tied"].n_days, result["tied"].spearman) == pytest.approx(
        (4, 0.948683)
    )
    assert (result["line"].pearson, result["line"].pearson_p) == (-1, 0)
    assert (result["line"].slope, result["line"].intercept) == pytest.approx(
        (-0.3, 1.2)
    )
    assert (
        result["flat"].pearson,
        result["flat"].spearman,
        result["flat"].spearman_p,
    ) == (None, None, None)
    assert (result["two"].pearson, result["two"].pearson_p, result["two"].slope) == (
        1,
        None,
        None,
    )
    assert (result["none"].n_days, result["none"].pearson) == (0, None)


def test_mann_whitney(spark):
    samples = {
        "worked": ([1, 2, 2, 4], [2, 5, 6]),
        "equal": ([3, 3], [3]),
        "balanced": ([1, 4], [2, 3]),
        "alone": ([1], []),
    }
    records = [
        (name, group == 0, x)
        for name, groups in samples.items()
        for group, values in enumerate(groups)
        for x in values
    ]
    df = spark.createDataFrame(records, "name string, first boolean, x int")
    result = {
        row.name: row
        for row in mann_whitney(df, "x", F.col("first"), ["name"]).collect()
    }
    assert (result["worked"].u_statistic, result["worked"].p_value) == pytest.approx(
        (2, 0.1991), abs=5e-5
    )
    assert result["equal"].p_value == result["balanced"].p_value == 1
    assert "alone" not in result


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 12), min_size=1, max_size=7)] * 2)
def test_exact_p_value_matches_brute_force(control, other):
    u_statistic, p_value = brute_force_mann_whitney(control, other)
    tie_sizes = np.unique([*control, *other], return_counts=True)[1].tolist()
    assert exact_tail(tie_sizes, len(control), u_statistic) == pytest.approx(
        p_value, rel=1e-12
    )


def test_exact_p_value_is_used_only_for_small_samples_without_ties(spark):
    samples = {
        "small": (range(8), range(8, 30)),
        "tied": ([1, 2, 2, 4], [2, 5, 6]),
        "larger": (range(9), range(9, 30)),
        "huge": (range(0, 400, 2), range(1, 400, 2)),
    }
    records = [
        (name, not group, x)
        for name in samples
        for group, values in enumerate(samples[name])
        for x in values
    ]
    df = spark.createDataFrame(records, "name string, first boolean, x int")
    asymptotic, exact = (
        {
            row.name: row
            for row in mann_whitney(
                df, "x", F.col("first"), ["name"], use_exact
            ).collect()
        }
        for use_exact in (False, True)
    )
    assert (
        exact["small"].p_value
        == exact["small"].p_exact
        == pytest.approx(2 / math.comb(30, 8))
    )
    assert all(
        exact[name].p_value == asymptotic[name].p_value
        for name in ("tied", "larger", "huge")
    )
    assert [name for name in samples if exact[name].has_ties] == ["tied"]
    assert (exact["larger"].p_exact, exact["huge"].p_exact) == (
        pytest.approx(2 / math.comb(30, 9)),
        None,
    )


def test_mann_whitney_with_distributed_ranking_matches_window_ranking(
    spark, like_a_cluster
):
    name_expr = "CASE WHEN id < 12 THEN 'small' WHEN id % 5 > 0 THEN 'hot' END AS name"
    value_expr = "CASE WHEN id % 97 = 0 THEN NULL WHEN id % 3 = 0 THEN 0 ELSE hash(id) % 500 END AS x"
    df = spark.range(3000).selectExpr(name_expr, "id % 4 > 0 AS first", value_expr)
    windowed = mann_whitney(df, "x", F.col("first"), ["name"], exact=True)
    distributed = mann_whitney(
        df, "x", F.col("first"), ["name"], exact=True, largest_group=None
    ).toArrow()
    assert_results_equal(distributed, windowed)
    results = {row["name"]: row for row in distributed.to_pylist()}
    hot_group = df.where("name = 'hot'").dropna().toPandas()
    assert [name for name, result in results.items() if result["p_exact"]] == [
        "small"
    ] and None in results
    n_pairs = results["hot"]["n_control"] * results["hot"]["n_other"]
    assert results["hot"]["u_statistic"] / n_pairs == pytest.approx(
        roc_auc(hot_group["first"], hot_group.x)
    )


def test_monthly_special_day_statistics_match_brute_force(spark, sample):
    volumes = {}
    for day, day_class, n in rows(
        sql(
            sample.folder,
            f"SELECT demand_date, day_class, n_requests FROM ({demand_sql.DAILY_DEMAND})",
        )
    ):
        volumes.setdefault((day.replace(day=1), day_class), []).append(n)
    result = demand.small_sample_day_tests(spark, sample.folder).collect()
    assert {row[:2] for row in result} == {
        key for key in volumes if key[1] in ("holiday", "extreme")
    }
    for row in result:
        normal = volumes[row.month_start, "normal"]
        special = volumes[row.month_start, row.day_class]
        has_ties = len({*normal, *special}) < len(normal) + len(special)
        assert (row.n_normal, row.n_special, row.has_ties) == (
            len(normal),
            len(special),
            has_ties,
        )
        if min(len(normal), len(special)) <= 6:
            assert (row.u_statistic, row.p_exact) == pytest.approx(
                brute_force_mann_whitney(normal, special)
            )


def test_single_value_has_zero_normal_quantile_and_no_fitted_line(spark):
    point = normal_scores(
        spark.createDataFrame([(1, 4.0)], "day int, x double"), "x", "day"
    ).first()
    assert (point.value_rank, point.normal_quantile, point.slope, point.intercept) == (
        1,
        0,
        None,
        None,
    )
