"""Custom ``ml.Pipeline`` stages that transform raw request features into model input.

Each stage is fitted on the rows where ``trainingCol`` is true and transforms all rows, so one pass covers both the
training and test sets. The stages can be tuned, saved and loaded like built-in MLlib stages.
"""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.features.encoding import (
    ENCODED_COLUMNS,
    N_FOLDS,
    SMOOTHING,
    CategoryRates,
)
from citydesk.features.observed import rain_statistics
from citydesk.features.scaling import (
    Scaler,
    feature_statistics,
    assert_no_missing_features,
)
from citydesk.functions.chance import SEED
from citydesk.functions.dates import opened_date
from citydesk.functions.numeric import double
from citydesk.functions.weather import extreme_flags
from citydesk.sources.store import Store

IS_TRAIN = "is_train"


class PersistableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that take params as keyword arguments and persist them with the pipeline."""

    trainingCol = Param(
        Params._dummy(),
        "trainingCol",
        "marks the rows to learn from",
        TypeConverters.toString,
    )
    defaults: dict[str, Any] = {}

    def __init__(self, **kwargs: Any):
        super().__init__()
        self._setDefault(trainingCol=IS_TRAIN, **self.defaults)
        self._set(**kwargs)

    def training_rows(self, dataset: DataFrame) -> DataFrame:
        return dataset.filter(F.col(self.getOrDefault("trainingCol")))


class RateEncoder(Estimator, PersistableStage, HasInputCols, HasSeed):
    """Target encoder that fits a smoothed resolution rate per category value. See :class:`CategoryRates`."""

    smoothing = Param(
        Params._dummy(),
        "smoothing",
        "requests added at the overall rate",
        TypeConverters.toFloat,
    )
    numFolds = Param(
        Params._dummy(),
        "numFolds",
        "folds that encode each other",
        TypeConverters.toInt,
    )
    defaults = {
        "inputCols": list(ENCODED_COLUMNS),
        "smoothing": SMOOTHING,
        "numFolds": N_FOLDS,
        "seed": SEED,
    }

    def _fit(self, dataset: DataFrame) -> RateEncoderModel:
        params = map(self.getOrDefault, ["inputCols", "smoothing", "numFolds", "seed"])
        return self._copyValues(
            RateEncoderModel(CategoryRates.learn(self.training_rows(dataset), *params))
        )


class RateEncoderModel(Model, PersistableStage):
    """Adds target encodings: out-of-fold where ``trainingCol`` is present and true, otherwise from all folds.

    The rates remain a table, both in memory and when saved, because category cardinality is unbounded.
    """

    def __init__(self, rates: CategoryRates | None = None):
        super().__init__()
        self.rates = rates

    def _transform(self, dataset: DataFrame) -> DataFrame:
        training_col = self.getOrDefault("trainingCol")
        return self.rates.encode(
            dataset, F.col(training_col) if training_col in dataset.columns else None
        )

    def write(self) -> DefaultParamsWriter:
        return _RatesWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _RatesReader(cls)


class _RatesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.rates.save(Store(self.sparkSession, path))


class _RatesReader(DefaultParamsReader):
    def load(self, path: str) -> RateEncoderModel:
        model = super().load(path)
        model.rates = CategoryRates.load(Store(self.sparkSession, path))
        return model


class WeatherFlagger(Estimator, PersistableStage):
    """Fits the extreme-rain threshold from precipitation on the opening dates of the training requests."""

    def _fit(self, dataset: DataFrame) -> WeatherFlaggerModel:
        daily_counts = (
            self.training_rows(dataset)
            .groupBy(opened_date(), "precipitation_sum")
            .count()
        )
        threshold, median = rain_statistics(daily_counts).first()
        return self._copyValues(
            WeatherFlaggerModel(rainThreshold=threshold, medianRain=median)
        )


class WeatherFlaggerModel(Model, PersistableStage):
    """Adds ``is_extreme_rain`` and ``is_extreme_heat``."""

    rainThreshold = Param(
        Params._dummy(),
        "rainThreshold",
        "daily precipitation above which rain is extreme",
    )
    medianRain = Param(
        Params._dummy(),
        "medianRain",
        "precipitation on the day of the median training request",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            extreme_flags(double(self.getOrDefault("rainThreshold")))
        )


class _ScalerStage(PersistableStage):
    keptCols = Param(
        Params._dummy(),
        "keptCols",
        "columns that pass through",
        TypeConverters.toListString,
    )
    defaults = {"keptCols": ["request_id"]}


class FeatureScaler(Estimator, _ScalerStage, HasInputCols):
    """Fits the exact median, mean and standard deviation of each feature. See :class:`Scaler`."""

    def _fit(self, dataset: DataFrame) -> FeatureScalerModel:
        stats_df = feature_statistics(self.training_rows(dataset), self.getInputCols())
        stats_df = dataset.sparkSession.createDataFrame(stats_df.toArrow())
        model = FeatureScalerModel(
            scales=asdict(Scaler.from_statistics(stats_df, self.getInputCols()))
        )
        model.statistics = stats_df
        return self._copyValues(model)


class FeatureScalerModel(Model, _ScalerStage):
    """Imputes and standardizes features, adds missing-value indicators and passes ``keptCols`` through.

    The training ``statistics`` are only available on a newly fitted model, not on a loaded one.
    """

    scales = Param(
        Params._dummy(),
        "scales",
        "each feature's median, mean and deviation, and which are flagged",
    )
    statistics: DataFrame | None = None

    @property
    def scaler(self) -> Scaler:
        return Scaler(**self.getOrDefault("scales"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return assert_no_missing_features(
            self.scaler.apply(dataset, self.getOrDefault("keptCols")),
            self.scaler.columns,
        )
