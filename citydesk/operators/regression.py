"""Ridge regression per daily series, and forecast error metrics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_ridge(
    daily_df: DataFrame,
    features: Sequence[str],
    target: str,
    series_col: str,
    alpha: float = 1.0,
) -> DataFrame:
    """Fit an ``intercept`` and ``weights`` per series, minimizing squared error plus ``alpha * |weights|^2``.

    The intercept is not penalized and features are not scaled. Series are fitted in parallel; each has only one row
    per day, so its task solves the normal equations directly.
    """
    features = list(features)

    def fit_series(table: pa.Table) -> pa.Table:
        x = np.column_stack([table[name].to_numpy() for name in features]).astype(float)
        y = table[target].to_numpy().astype(float)
        centred = x - x.mean(axis=0)
        weights = np.linalg.solve(
            centred.T @ centred + alpha * np.eye(len(features)),
            centred.T @ (y - y.mean()),
        )
        intercept = y.mean() - x.mean(axis=0) @ weights
        return pa.table(
            {
                series_col: table[series_col].slice(0, 1),
                "intercept": [intercept],
                "weights": [weights],
            }
        )

    schema = f"{series_col} {daily_df.schema[series_col].dataType.simpleString()}, intercept double, weights array<double>"
    return (
        daily_df.select(series_col, target, *features)
        .groupBy(series_col)
        .applyInArrow(fit_series, schema)
    )


def linear_prediction(features: Sequence[str]) -> Column:
    """Return the prediction for rows already joined to their series' ``intercept`` and ``weights``."""
    return F.expr(
        " + ".join(
            [
                "intercept",
                *[
                    f"weights[{index}] * `{name}`"
                    for index, name in enumerate(features)
                ],
            ]
        )
    )


def regression_metrics(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_test``, RMSE, MAE and R^2 of ``predicted`` vs. ``actual``. R^2 is null if ``actual`` is constant."""
    error = F.col("actual") - F.col("predicted")
    mse = F.avg(error * error)
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n_test"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(
            F.min("actual") < F.max("actual"),
            1 - F.try_divide(mse, F.var_pop("actual")),
        ).alias("r2"),
    )
