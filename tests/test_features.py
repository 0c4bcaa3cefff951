from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from citydesk.features.encoding import ENCODED_COLUMNS, CategoryRates
from citydesk.features.observed import holiday_distances, build_raw_features
from citydesk.features.scaling import (
    Scaler,
    feature_statistics,
    is_binary,
    assert_no_missing_features,
)
from citydesk.features.state import FEATURES, FeatureState
from citydesk.functions.outcome import STUDY_YEARS
from citydesk.jobs.features import build_features
from citydesk.plans import features, features_sql
from citydesk.sources.store import Store
from tests.support import assert_results_equal, to_pandas, rows, sql


def index_by_request_id(result) -> pd.DataFrame:
    return to_pandas(result).set_index("request_id").sort_index()


def encode_out_of_fold(train: pd.DataFrame, column: str) -> pd.Series:
    """Target-encode each fold using smoothed resolution rates from the other folds."""
    encoded = []
    for fold, held_out in train.groupby("fold"):
        out_of_fold_labels = train[train.fold != fold].groupby(column).resolved
        rates = (out_of_fold_labels.sum() + 10 * train.resolved.mean()) / (
            out_of_fold_labels.size() + 10
        )
        encoded.append(held_out[column].map(rates).fillna(train.resolved.mean()))
    return pd.concat(encoded).sort_index()


def test_holiday_distances(spark):
    days = spark.createDataFrame(
        [(date(2023, 1, day),) for day in (5, 10, 13, 13, 25)] + [(date(2025, 1, 20),)],
        "day date",
    )
    holidays = spark.createDataFrame(
        [(date(2023, 1, day),) for day in (10, 10, 20)], "holiday_date date"
    )
    distances = [row[1:] for row in rows(holiday_distances(days, holidays))]
    assert distances == [(0, 365, 5), (1, 0, 0), (0, 3, 7), (0, 5, 365), (0, 731, 365)]
    assert {row[1:] for row in rows(holiday_distances(days, holidays.limit(0)))} == {
        (0, 365, 365)
    }


def test_encoding_smooths_rare_categories_and_uses_prior_for_unseen(spark, store):
    schema = "request_id bigint, agency string, resolved int"
    train = spark.createDataFrame(
        [(1, "A", 1), (2, "A", 1), (3, "A", 0), (4, None, 0)], schema
    )
    test = spark.createDataFrame(
        [(5, "A", 0), (6, "unknown", 1), (7, None, 1), (8, "a", 1)], schema
    )
    CategoryRates.fit(train, store, ["agency"])
    encoded = index_by_request_id(CategoryRates.load(store).encode(test))
    assert encoded.agency_encoded.tolist() == pytest.approx(
        [7 / 13, 5 / 11, 5 / 11, 0.5]
    )
    assert (
        index_by_request_id(
            CategoryRates.fit(train.limit(0), store, ["agency"]).encode(test)
        )
        .agency_encoded.isna()
        .all()
    )


def test_training_rows_are_encoded_out_of_fold(spark, rough):
    result = index_by_request_id(features.encode_out_of_fold(spark, rough.folder))
    train = result.join(
        index_by_request_id(sql(rough.folder, features_sql.TERRITORY_FEATURES))
    )
    for column, feature in ENCODED_COLUMNS.items():
        np.testing.assert_allclose(
            result[feature], encode_out_of_fold(train, column), rtol=1e-12
        )
    np.testing.assert_allclose(
        result.district_rate,
        train.groupby("district_id").resolved.transform("mean"),
        rtol=1e-12,
    )


def test_missing_indicator_is_added_only_above_five_percent_null_rate(spark):
    train = spark.range(20).selectExpr(
        "id",
        "nullif(id, 0) AS one",
        "if(id < 2, NULL, id) AS two",
        "7 AS flat",
        "0 AS is_on",
    )
    columns = ["one", "two", "flat", "is_on"]
    scaler = Scaler.from_statistics(feature_statistics(train, columns), columns)
    result = to_pandas(scaler.apply(train, ["id"])).sort_values("id")
    assert scaler.columns == [*columns, "two_missing"]
    assert (scaler.medians["one"], scaler.medians["two"]) == (10, 10.5)
    assert result.missing_flags.tolist() == ["two"] * 2 + [""] * 18
    assert (result.two.mean(), result.two.std(ddof=0)) == pytest.approx((0, 1))
    assert (result.flat == 0).all()


@pytest.mark.parametrize("gap", [None, float("nan")])
def test_missing_value_after_imputation_raises(spark, gap):
    imputed = spark.createDataFrame(
        [(1, 0.5, 1), (2, gap, 0)], "request_id bigint, x double, is_on int"
    )
    assert assert_no_missing_features(
        imputed.where("request_id = 1"), ["x", "is_on"]
    ).collect() == [(1, 0.5, 1)]
    with pytest.raises(Exception, match="Request 2 still lacks"):
        assert_no_missing_features(imputed, ["x", "is_on"]).collect()


def test_all_null_training_feature_fails_job_without_publishing(small_sample, store):
    null_wind_df = small_sample.weather.withColumn(
        "windspeed_max", F.lit(None).cast("double")
    )
    with pytest.raises(ValueError, match="windspeed_max"):
        build_features(small_sample.replacing(weather=null_wind_df), store)
    assert not store.has("feature_set")


def test_stored_features_match_pandas_imputation_and_scaling(sample, feature_set):
    result = index_by_request_id(feature_set.rows)
    query_names = [
        "RESOLUTION_LABELS",
        "CALENDAR_FEATURES",
        "WEATHER_FEATURES",
        "TERRITORY_FEATURES",
        "LOOKBACK_COUNTS",
        "ENCODED_REQUESTS",
    ]
    raw = pd.concat(
        [
            index_by_request_id(sql(sample.folder, getattr(features_sql, name)))
            for name in query_names
        ],
        axis=1,
    ).dropna(subset="split")
    assert result.split.equals(raw.split)
    assert (result.resolved == raw.resolved).all()

    is_train = raw.split == "train"
    for column, feature in ENCODED_COLUMNS.items():
        raw.loc[is_train, feature] = encode_out_of_fold(
            raw[is_train].assign(fold=result.fold), column
        )
    for feature in FEATURES:
        imputed = raw[feature].fillna(raw[feature][is_train].median())
        scaled = (
            imputed
            if is_binary(feature)
            else (imputed - imputed[is_train].mean()) / imputed[is_train].std(ddof=0)
        )
        np.testing.assert_allclose(result[feature], scaled, atol=1e-9, err_msg=feature)

    missing_mask = raw[list(FEATURES)].isna()
    flagged = sorted(missing_mask.columns[missing_mask[is_train].mean() > 0.05])
    assert (
        sorted(feature_set.columns[len(FEATURES) :])
        == [f"{feature}_missing" for feature in flagged]
        != []
    )
    assert result.missing_flags.tolist() == [
        ",".join(np.compress(row_mask, flagged))
        for row_mask in missing_mask[flagged].to_numpy()
    ]


def test_features_ignore_test_labels_and_are_reproducible_from_saved_state(
    spark, sample, feature_set
):
    delayed_closed_at = F.when(
        STUDY_YEARS.is_test(), F.expr("closed_at + INTERVAL 30 DAYS")
    ).otherwise(F.col("closed_at"))
    tables = sample.replacing(
        requests=sample.requests.withColumn("closed_at", delayed_closed_at).repartition(
            5
        )
    )
    columns = ["request_id", "fold", *feature_set.columns]
    rebuilt = build_features(tables, Store.scratch(spark))
    assert_results_equal(
        rebuilt.rows.select(*columns), feature_set.rows.select(*columns), tolerance=0
    )
    transformed = FeatureState.load(feature_set.bundle).transform(
        build_raw_features(tables).where(STUDY_YEARS.is_test())
    )
    assert_results_equal(
        transformed.select(*columns), feature_set.test.select(*columns), tolerance=0
    )
