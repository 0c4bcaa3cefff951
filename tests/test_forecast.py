from datetime import timedelta
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from citydesk.demand import forecast
from citydesk.jobs.demand import analyse_demand, forecast_districts
from citydesk.plans import demand_sql, forecasting, forecasting_sql, territory_sql
from citydesk.sources.store import Store
from tests.support import assert_results_equal, to_pandas, sql

FEATURES = list(forecast.FEATURES)


def ridge(days: pd.DataFrame):
    """Fit ridge regression on the training days by augmented least squares and return the prediction function."""
    train = days[days.split == "train"]
    design_matrix = np.vstack(
        [np.c_[np.ones(len(train)), train[FEATURES]], np.eye(len(FEATURES) + 1)[1:]]
    )
    weights = np.linalg.lstsq(
        design_matrix, np.r_[train.n_requests, np.zeros(len(FEATURES))]
    )[0]
    return lambda pdf: weights[0] + pdf[FEATURES].to_numpy(float) @ weights[1:]


def replace_demand_history(days: pd.DataFrame, volume: pd.Series) -> pd.DataFrame:
    """Return `days` with the target, lag features and trailing means recomputed from `volume`."""
    lags = {f"lag_{n}": volume.shift(n) for n in (1, 2, 3, 7)}
    return days.assign(
        n_requests=volume,
        **lags,
        **{f"prior_mean_{n}": volume.shift().rolling(n).mean() for n in (7, 14, 30)},
    )


def index_by_date(result) -> pd.DataFrame:
    return to_pandas(result).set_index("demand_date").sort_index()


@pytest.fixture(scope="module")
def days(sample):
    return index_by_date(sql(sample.folder, forecasting_sql.FORECAST_FEATURES))


@pytest.fixture(scope="module")
def volume(sample):
    return index_by_date(sql(sample.folder, demand_sql.DAILY_DEMAND)).n_requests.astype(
        float
    )


@pytest.fixture(scope="module")
def study(spark, sample):
    store = Store.scratch(spark)
    analyse_demand(sample, store)
    return store


def test_ridge_matches_penalized_least_squares(spark, sample, days):
    test = days[days.split == "test"]
    result = index_by_date(forecasting.forecast_ridge(spark, sample.folder))
    assert result.index.equals(test.index)
    assert result.predicted.to_numpy() == pytest.approx(ridge(days)(test), abs=1e-8)
    assert result.residual.to_numpy() == pytest.approx(
        test.n_requests - result.predicted
    )


def test_outlook_matches_recursive_forecast(spark, sample, days, volume):
    predict = ridge(days)
    test_days = set(days.index[days.split == "test"])
    expected = {}
    for start in test_days:
        projected_volume = volume.copy()
        for offset in range(3):
            day = start + timedelta(days=offset)
            if day not in test_days:
                break
            projected_volume[day] = expected[start, offset + 1, day] = predict(
                replace_demand_history(days.loc[[day]], projected_volume)
            )[0]
    outlook = to_pandas(forecasting.demand_outlook_three_days(spark, sample.folder))
    assert outlook.set_index(
        ["start_date", "horizon", "demand_date"]
    ).predicted.to_dict() == pytest.approx(expected, abs=1e-8)
    assert outlook.actual.tolist() == volume[outlook.demand_date].tolist()


def test_fits_one_model_per_district(sample, store, days, volume):
    query = """
        SELECT district_id, partition_date, count(*) n FROM requests JOIN districts USING (district_id) GROUP BY ALL"""
    counts = to_pandas(sql(sample.folder, query)).pivot(
        index="partition_date", columns="district_id", values="n"
    )
    result = to_pandas(forecast_districts(sample, store)).set_index("district_id")
    assert sorted(result.index) == sorted(counts.columns)
    for district, series in counts.reindex(volume.index).fillna(0).items():
        district_features = replace_demand_history(days, series)
        test = district_features[district_features.split == "test"]
        residuals = test.n_requests - ridge(district_features)(test)
        variance = test.n_requests.var(ddof=0) or np.nan
        expected = [
            len(district_features) - len(test),
            len(test),
            np.sqrt((residuals**2).mean()),
            residuals.abs().mean(),
            1 - (residuals**2).mean() / variance,
        ]
        assert result.loc[district].tolist() == pytest.approx(
            expected, abs=1e-8, nan_ok=True
        )
    assert store.read("district_forecasts").count() == result.n_test.sum()


def test_residual_qq_plot_matches_reference(spark, sample):
    qq_plot = to_pandas(
        forecasting.forecast_residual_quantiles(spark, sample.folder)
    ).sort_values("residual_rank")
    n = len(qq_plot)
    positions = [
        1 - 0.5 ** (1 / n),
        *[(i - 0.3175) / (n + 0.365) for i in range(2, n)],
        0.5 ** (1 / n),
    ]
    assert qq_plot.residual.is_monotonic_increasing
    assert qq_plot.normal_quantile.tolist() == [
        round(NormalDist().inv_cdf(position), 9) for position in positions
    ]
    assert qq_plot[["slope", "intercept"]].iloc[0].tolist() == pytest.approx(
        np.polyfit(qq_plot.normal_quantile, qq_plot.residual, 1)
    )
    assert (
        np.bincount(qq_plot.bin_index).tolist()
        == np.histogram(qq_plot.residual, 40)[0].tolist()
    )


def test_forecasts_are_empty_without_training_data(spark, small_sample):
    test_df = forecasting.forecast_features(spark, small_sample.folder).where(
        "split = 'test'"
    )
    assert forecast.ridge_forecast(test_df).isEmpty()
    assert forecast.forest_forecast(test_df, forecast.fit_forest(test_df)).isEmpty()


def test_random_forest_outperforms_training_mean_baseline(study, days):
    train_targets = days.n_requests[days.split == "train"]
    result = to_pandas(study.read("forecasts").where("model_name = 'forest'"))
    assert result.predicted.between(train_targets.min(), train_targets.max()).all()
    assert (result.residual**2).mean() < (
        (result.actual - train_targets.mean()) ** 2
    ).mean()
    importances = to_pandas(study.read("forecast_importances")).sort_values(
        "importance_rank"
    )
    assert sorted(importances.feature) == sorted(FEATURES)
    assert importances.importance.is_monotonic_decreasing
    assert importances.importance.sum() == pytest.approx(1)


def test_stored_metrics_and_residuals_match_stored_forecasts(study):
    forecasts = to_pandas(study.read("forecasts"))
    metrics = to_pandas(study.read("forecast_metrics")).set_index("model_name")
    for name, group in forecasts.groupby("model_name"):
        assert metrics.r2[name] == pytest.approx(
            1 - (group.residual**2).mean() / group.actual.var(ddof=0)
        )
    best_model = metrics.r2.idxmax()
    assert list(metrics.index[metrics.is_best]) == [best_model]
    assert sorted(to_pandas(study.read("forecast_residuals")).residual) == sorted(
        forecasts.residual[forecasts.model_name == best_model]
    )
    histogram = to_pandas(study.read("forecast_residual_histogram"))
    assert (len(histogram), histogram.n_requests.sum()) == (
        40,
        metrics.n_test[best_model],
    )


def test_findings_match_sql_on_raw_tables(study, sample):
    expected_sql = f"""
        SELECT count(*) AS n_requests, (SELECT count(*) FROM ({demand_sql.DAILY_DEMAND})) AS n_days,
               (SELECT max(rain_p95) FROM ({demand_sql.DAILY_DEMAND})) AS rain_p95,
               (SELECT spearman FROM ({demand_sql.RAIN_WINDOW_CORRELATION}) WHERE window_days = 1) AS rain_spearman,
               (SELECT min_by(request_type, sensitivity_rank) FROM ({demand_sql.RAIN_SENSITIVE_TYPES}))
                   AS most_sensitive_type,
               (SELECT top_territory FROM leaders) AS top_district,
               (SELECT concentration_ratio FROM leaders) AS concentration_ratio,
               count_if(latitude > -23.1 AND latitude < -22.7 AND longitude > -43.8 AND longitude < -43.1) / count(*)
                   AS located_share,
               (SELECT p_value FROM tests WHERE day_class = 'holiday') AS holiday_p,
               (SELECT p_value FROM tests WHERE day_class = 'extreme') AS extreme_p
        FROM requests"""
    concentration_sql = f"SELECT * FROM ({territory_sql.TERRITORY_CONCENTRATION}) WHERE territory_level = 'district'"
    findings = study.read("findings")
    query = f"WITH leaders AS ({concentration_sql}), tests AS ({demand_sql.SPECIAL_DAY_TESTS}) {expected_sql}"
    assert_results_equal(
        findings.drop("ridge_r2", "forest_r2"), sql(sample.folder, query)
    )
    r2 = to_pandas(study.read("forecast_metrics")).set_index("model_name").r2
    assert tuple(findings.select("ridge_r2", "forest_r2").first()) == (
        r2["ridge"],
        r2["forest"],
    )
    assert_results_equal(
        study.read("type_mix_by_area"),
        sql(sample.folder, territory_sql.TYPE_MIX_BY_AREA),
    )


def test_wide_type_counts_match_pivoted_long_format(study):
    pivoted = to_pandas(study.read("daily_type_counts")).pivot(
        index="demand_date", columns="type_rank", values="n_requests"
    )
    assert (
        index_by_date(study.read("daily_type_counts_wide")).to_numpy()
        == pivoted.to_numpy()
    ).all()
