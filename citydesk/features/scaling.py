"""Median imputation and feature standardization using training set statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.dates import month_start, opened_date
from citydesk.operators.reshape import melt, melted_column_name
from citydesk.operators.summary import summarize

# Add a missing-value indicator for features that are missing in more than 1 in N training rows.
MISSING_FLAG_ONE_IN = 20
MIN_STDDEV = 1e-12


def feature_statistics(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's missing count and exact median, plus its mean, stddev, min and max after imputation."""
    return summarize(train_df, features).select(
        F.col("column_name").alias("feature"),
        F.col("n_rows").alias("n_train"),
        "n_missing",
        (F.col("n_missing") * MISSING_FLAG_ONE_IN > F.col("n_rows")).alias("flagged"),
        "median_value",
        "mean_value",
        "sd_population",
        "sd_sample",
        "min_value",
        "max_value",
    )


def _scaling_divisor() -> Column:
    return F.when(F.col("sd_population") < MIN_STDDEV, 1.0).otherwise(
        F.col("sd_population")
    )


def is_binary(feature: str) -> bool:
    """Return whether the feature name denotes a 0/1 flag. Flags are not scaled."""
    return feature.startswith("is_") or feature.endswith("_missing")


@dataclass(frozen=True)
class Scaler:
    """Per-feature median, mean and stddev, in model order, and the features that get a missing-value indicator."""

    medians: dict[str, float]
    means: dict[str, float]
    deviations: dict[str, float]
    flagged: list[str]

    @classmethod
    def from_statistics(cls, stats_df: DataFrame, features: Sequence[str]) -> Scaler:
        stats = {
            row.feature: row
            for row in stats_df.withColumn("deviation", _scaling_divisor()).collect()
        }
        all_null_features = [
            feature for feature in features if stats[feature].median_value is None
        ]
        if all_null_features:
            raise ValueError(
                f"No training request has a value for {', '.join(all_null_features)}."
            )
        return cls(
            medians={feature: stats[feature].median_value for feature in features},
            means={feature: stats[feature].mean_value for feature in features},
            deviations={feature: stats[feature].deviation for feature in features},
            flagged=[feature for feature in features if stats[feature].flagged],
        )

    @property
    def columns(self) -> list[str]:
        """The model's input columns: the features followed by their missing-value indicators."""
        return [*self.medians, *[f"{feature}_missing" for feature in self.flagged]]

    def apply(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Impute nulls with the median, then standardize non-binary features with the training mean and stddev.

        Returns the ``keep`` columns, the model columns and ``missing_flags``, listing each row's null flagged features.
        """
        missing_names_sql = "".join(
            f", if({feature} IS NULL, '{feature}', NULL)"
            for feature in sorted(self.flagged)
        )
        return df.selectExpr(
            *keep,
            *[
                f"{self._filled_and_scaled(feature)} AS {feature}"
                for feature in self.medians
            ],
            *[
                f"int({feature} IS NULL) AS {feature}_missing"
                for feature in self.flagged
            ],
            f"concat_ws(','{missing_names_sql}) AS missing_flags",
        )

    def _filled_and_scaled(self, feature: str) -> str:
        imputed_sql = f"coalesce({feature}, {self.medians[feature]!r}D)"
        if is_binary(feature):
            return f"int({imputed_sql})"
        return f"({imputed_sql} - {self.means[feature]!r}D) / {self.deviations[feature]!r}D"

    def unscaled(self, feature: str) -> Column:
        """Convert a standardized feature back to its original units."""
        return F.col(feature) * self.deviations[feature] + self.means[feature]


def assert_no_missing_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``df`` with a lazy row-level check that fails the job on a null or NaN feature, avoiding an extra scan."""
    total = F.expr(" + ".join(features))
    error_message = F.format_string(
        "Request %s still lacks a feature after filling.", "request_id"
    )
    checked_id = F.when(
        total.isNull() | total.isNaN(), F.raise_error(error_message)
    ).otherwise(F.col("request_id"))
    return df.withColumn("request_id", checked_id)


def monthly_drift(
    df: DataFrame, stats_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the shift of each unscaled feature's monthly mean from its training mean, in training stddevs."""
    monthly_totals = (
        melt(df, features, keep=[month_start(opened_date()).alias("month_start")])
        .groupBy("month_start", "column_index")
        .agg(
            F.count("*").alias("n_requests"),
            F.count("value").alias("_present"),
            F.sum("value").alias("_sum"),
        )
        .withColumn("feature", melted_column_name(features))
    )
    n_requests = F.col("n_requests")
    n_missing = F.col("n_requests") - F.col("_present")
    mean = (
        F.coalesce("_sum", F.lit(0.0)) + n_missing * F.col("median_value")
    ) / n_requests
    return monthly_totals.join(F.broadcast(stats_df), "feature").select(
        "month_start",
        "feature",
        n_requests,
        (n_missing / n_requests).alias("missing_share"),
        mean.alias("mean_value"),
        ((mean - stats_df["mean_value"]) / _scaling_divisor()).alias("mean_shift"),
    )
