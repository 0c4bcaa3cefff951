"""Build and persist the train and test feature tables for the resolution models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.features.labels import select_labelled_requests
from citydesk.features.observed import build_raw_features
from citydesk.features.scaling import feature_statistics, monthly_drift
from citydesk.features.state import (
    MONITORED_FEATURES,
    FeatureState,
    TrainingStatistics,
    is_training_row,
)
from citydesk.functions.chance import SEED
from citydesk.functions.outcome import STUDY_YEARS, SplitYears
from citydesk.operators.reshape import create_literal_table
from citydesk.session import run_in_parallel, materialize_columns
from citydesk.sources.catalog import BucketSpec
from citydesk.sources.files import Files
from citydesk.sources.store import Store, row_and_null_counts
from citydesk.sources.tables import Tables

_NAME = "feature_set"
_CLASS_BALANCE_SCHEMA = "split string, n_requests bigint, n_resolved bigint, n_delayed bigint, resolved_rate double"


@dataclass(frozen=True)
class FeatureSet:
    """Stored features and labels for both splits, keyed by ``request_id``, with the fitted pipeline state."""

    bundle: Store
    rows: DataFrame
    state: FeatureState

    @classmethod
    def load(cls, store: Store) -> FeatureSet:
        bundle = store.bundle(_NAME)
        return cls(bundle, bundle.read("features"), FeatureState.load(bundle))

    @property
    def columns(self) -> Sequence[str]:
        return self.state.columns

    @property
    def buckets(self) -> BucketSpec:
        """The feature table's bucket spec. Tables written with it join ``train`` or ``test`` without a shuffle."""
        return self.bundle.buckets("features")

    @cached_property
    def train(self) -> DataFrame:
        return self.bundle.read_bucketed("features", split="train")

    @cached_property
    def test(self) -> DataFrame:
        return self.bundle.read_bucketed("features", split="test")


def build_features(
    tables: Tables, store: Store, years: SplitYears = STUDY_YEARS, seed: int = SEED
) -> FeatureSet:
    """Fit the feature pipeline on the training year, transform both splits and write the ``feature_set`` bundle.

    The bundle contains ``features``, partitioned by split and bucketed by request, with row and null counts;
    ``feature_state``, the fitted pipeline with the feature summary ``statistics``; and ``class_balance``. To prevent
    leakage, closing times are used only for the label, and test requests are excluded from fitting.
    """
    spark = store.spark
    with store.new_bundle(_NAME) as bundle, Files.working_folder(spark) as staging_dir:
        staging = Store(spark, staging_dir)
        raw_features = build_raw_features(
            tables, years.is_train() | years.is_test()
        ).withColumn("split", years.split())
        staged_features = staging.write(
            "observed",
            raw_features,
            partition_by=["split"],
            measures={"n_rows": F.count("*")},
        )
        buckets = BucketSpec.for_rows(
            "request_id", staging.measures("observed")["n_rows"]
        )
        state, transformed = FeatureState.fit_transform(
            staged_features, F.col("split") == "train", seed
        )
        features, _ = run_in_parallel(
            spark,
            [
                lambda: _write_features(transformed, buckets, bundle),
                lambda: state.save(bundle),
            ],
        )
    return FeatureSet(bundle, features, state)


def _write_features(df: DataFrame, buckets: BucketSpec, bundle: Store) -> DataFrame:
    """Write the model input as ``features``, and ``class_balance`` from label counts collected during that write."""
    splits = ("train", "test")
    label_aggs = {
        f"{split}_{label}": F.expr(
            f"count_if(split = '{split}' AND resolved = {label})"
        )
        for split in splits
        for label in (0, 1)
    }
    df = df.withColumn("split", F.when(is_training_row(), "train").otherwise("test"))
    features = bundle.write(
        "features", df, ["split"], buckets, row_and_null_counts(df.columns) | label_aggs
    )
    write_metrics = bundle.measures("features")
    counts = [
        (split, write_metrics[f"{split}_1"], write_metrics[f"{split}_0"])
        for split in splits
    ]
    class_balance = [
        (
            split,
            n_resolved + n_delayed,
            n_resolved,
            n_delayed,
            n_resolved / (n_resolved + n_delayed),
        )
        for split, n_resolved, n_delayed in counts
        if n_resolved + n_delayed
    ]
    bundle.write(
        "class_balance",
        create_literal_table(bundle.spark, class_balance, _CLASS_BALANCE_SCHEMA),
    )
    return features


def _prepare_monitoring_inputs(
    tables: Tables, store: Store, years: SplitYears, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Return unscaled features for requests matching ``condition``, and the stored training ``feature_statistics``."""

    def fit_training_stats() -> TrainingStatistics:
        train = select_labelled_requests(
            tables.requests.filter(years.is_train()), "district_id"
        )
        return TrainingStatistics.fit(train, tables.weather, store, ["district_id"])

    training_stats, raw_features = run_in_parallel(
        store.spark,
        [fit_training_stats, lambda: build_raw_features(tables).filter(condition)],
    )
    encoded = training_stats.apply(raw_features, years.is_train())
    features = materialize_columns(
        encoded.select("opened_at", "fold", *MONITORED_FEATURES)
    )
    return features, store.write(
        "feature_statistics",
        feature_statistics(features.filter(is_training_row()), MONITORED_FEATURES),
    )


def audit_features(
    tables: Tables, store: Store, years: SplitYears = STUDY_YEARS
) -> DataFrame:
    """Write and return ``feature_statistics`` for the training year's unscaled features."""
    _, statistics = _prepare_monitoring_inputs(tables, store, years, years.is_train())
    return statistics


def monitor_drift(
    tables: Tables, store: Store, years: SplitYears = STUDY_YEARS
) -> DataFrame:
    """Write and return ``feature_drift``, comparing each later month's features with the training year."""
    features, statistics = _prepare_monitoring_inputs(
        tables, store, years, years.is_train() | years.is_after_training()
    )
    return store.write(
        "feature_drift",
        monthly_drift(
            features.filter(~is_training_row()), statistics, MONITORED_FEATURES
        ),
    )
