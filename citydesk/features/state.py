"""Feature engineering state, fitted once on the training set and applied to any request."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.features.encoding import ENCODED_COLUMNS, CategoryRates
from citydesk.features.observed import (
    CALENDAR_FEATURES,
    LOCATION_FEATURES,
    WEATHER_FEATURES,
    WORKLOAD_FEATURES,
    training_rain_statistics,
)
from citydesk.features.scaling import Scaler
from citydesk.features.stages import (
    IS_TRAIN,
    FeatureScaler,
    RateEncoder,
    WeatherFlagger,
)
from citydesk.functions.chance import SEED
from citydesk.functions.numeric import double
from citydesk.functions.weather import extreme_flags
from citydesk.session import run_in_parallel
from citydesk.sources.store import Store

FEATURES = (
    *CALENDAR_FEATURES,
    *WEATHER_FEATURES,
    *LOCATION_FEATURES,
    *ENCODED_COLUMNS.values(),
    "district_rate",
    "is_complaint",
    *WORKLOAD_FEATURES,
)

# Target encodings of training rows depend on fold assignment, so they are excluded from audits and monitoring.
MONITORED_FEATURES = tuple(
    feature for feature in FEATURES if feature not in ENCODED_COLUMNS.values()
)

# Model input schema: these columns, then the imputed and scaled features, then ``missing_flags``.
_ROW_COLUMNS = ("request_id", "resolved", "fold")


def is_training_row() -> Column:
    """Return whether a model input row was used for fitting. Only training rows have a non-null fold."""
    return F.col("fold").isNotNull()


@dataclass(frozen=True)
class TrainingStatistics:
    """Category resolution rates and rainfall statistics computed from the training set."""

    rates: CategoryRates
    rain_threshold: float | None
    median_rain: float | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        weather: DataFrame,
        store: Store,
        columns: Sequence[str] = tuple(ENCODED_COLUMNS),
        seed: int = SEED,
    ) -> TrainingStatistics:
        """Fit and save the statistics. ``train_df`` must be deduplicated and contain the label and ``columns``."""
        rates, rain_stats = run_in_parallel(
            train_df.sparkSession,
            [
                lambda: CategoryRates.fit(train_df, store, columns, seed=seed),
                training_rain_statistics(train_df, weather).first,
            ],
        )
        store.write_settings("rain", rain_stats.asDict())
        return cls(rates, **rain_stats.asDict())

    @classmethod
    def load(cls, store: Store) -> TrainingStatistics:
        return cls(CategoryRates.load(store), **store.read_settings("rain"))

    def apply(self, df: DataFrame, is_train: Column | None = None) -> DataFrame:
        """Add unscaled target encodings and extreme-weather flags. ``is_train`` marks the rows used for fitting."""
        return self.rates.encode(df, is_train).withColumns(
            extreme_flags(double(self.rain_threshold))
        )


def feature_pipeline(seed: int = SEED) -> Pipeline:
    """Build the pipeline that turns raw features into model input. The ``is_train`` column marks the rows to fit on."""
    scaler = FeatureScaler(inputCols=list(FEATURES), keptCols=list(_ROW_COLUMNS))
    return Pipeline(stages=[RateEncoder(seed=seed), WeatherFlagger(), scaler])


def model_columns(model_input: DataFrame) -> list[str]:
    """Return the feature and missing-value indicator columns of ``model_input``, in order."""
    return model_input.drop(*_ROW_COLUMNS, "missing_flags").columns


@dataclass(frozen=True)
class FeatureState:
    """A fitted :func:`feature_pipeline`. It does not depend on any labels outside the training set."""

    pipeline: PipelineModel

    NAME = "feature_state"

    @classmethod
    def fit_transform(
        cls, raw_df: DataFrame, is_train: Column, seed: int = SEED
    ) -> tuple[FeatureState, DataFrame]:
        """Fit on the rows of the materialized raw features that satisfy ``is_train``.

        Returns the fitted state and the model input for all requests, with training rows encoded out-of-fold.
        """
        flagged_df = raw_df.withColumn(IS_TRAIN, is_train)
        state = cls(feature_pipeline(seed).fit(flagged_df))
        return state, state.transform(flagged_df)

    @classmethod
    def load(cls, store: Store) -> FeatureState:
        return cls(store.bundle(cls.NAME).read_model("pipeline"))

    def save(self, store: Store) -> None:
        """Save the pipeline and its training ``statistics`` as one bundle. Requires a newly fitted state."""
        with store.new_bundle(self.NAME) as bundle:
            bundle.write_model("pipeline", self.pipeline)
            bundle.write("statistics", self.pipeline.stages[-1].statistics.coalesce(1))

    @property
    def history(self) -> TrainingStatistics:
        encoder, flagger, _ = self.pipeline.stages
        return TrainingStatistics(
            encoder.rates, *map(flagger.getOrDefault, ["rainThreshold", "medianRain"])
        )

    @property
    def scaler(self) -> Scaler:
        return self.pipeline.stages[-1].scaler

    @property
    def columns(self) -> list[str]:
        """The model's input columns, in order."""
        return self.scaler.columns

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Transform raw features into model input. Rows are treated as unseen unless ``is_train`` is true."""
        return self.pipeline.transform(raw_df)
