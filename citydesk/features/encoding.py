"""Target encoding: replace each category with its on-time resolution rate in the training set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.chance import SEED, random_fold
from citydesk.functions.numeric import double
from citydesk.functions.text import fill_unknown
from citydesk.operators.lookup import look_up, size_in_bytes
from citydesk.session import materialize
from citydesk.sources.store import Store

# Maps each categorical column to its target-encoded feature.
ENCODED_COLUMNS = {
    "district_id": "district_encoded",
    "admin_region": "admin_region_encoded",
    "planning_area": "planning_area_encoded",
    "borough": "borough_encoded",
    "request_type": "type_encoded",
    "subtype": "subtype_encoded",
    "agency": "agency_encoded",
}
N_FOLDS = 5
SMOOTHING = 10.0

_RATES_SCHEMA = """
    column_name string, category_value string, n_requests bigint, n_resolved bigint,
    prior double, raw_rate double, encoded double, encoded_without_fold array<double>"""


@dataclass(frozen=True)
class CategoryRates:
    """Resolution rates per category value, smoothed towards the global rate ``prior``.

    ``rates`` is stored as a table because category cardinality is unbounded. The join strategy is chosen per column
    from ``n_bytes``, so one high-cardinality column does not force a fact table shuffle on a low-cardinality key.
    """

    rates: DataFrame
    prior: float | None
    n_bytes: Mapping[str, int]
    columns: Sequence[str]
    n_folds: int
    seed: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        store: Store,
        columns: Sequence[str] = tuple(ENCODED_COLUMNS),
        smoothing: float = SMOOTHING,
        n_folds: int = N_FOLDS,
        seed: int = SEED,
    ) -> CategoryRates:
        """Compute the rates with :meth:`learn`, save them and return the reloaded copy."""
        cls.learn(train_df, columns, smoothing, n_folds, seed).save(store)
        return cls.load(store)

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        smoothing: float,
        n_folds: int,
        seed: int,
    ) -> CategoryRates:
        """Compute rates for all columns and folds in one aggregation over deduplicated training requests.

        ``smoothing`` is a pseudo-count: the number of requests at the global rate added to each category value.
        """
        folds_df = train_df.withColumn("fold", random_fold("request_id", n_folds, seed))
        counts = materialize(
            folds_df.unpivot(
                ["fold", "resolved"], list(columns), "column_name", "category_value"
            )
            .groupBy("column_name", fill_unknown("category_value"))
            .agg(
                F.count("*").alias("n_requests"),
                F.sum("resolved").alias("n_resolved"),
                *[
                    F.expr(f"count_if(fold != {n}) AS requests_without_{n}")
                    for n in range(n_folds)
                ],
                *[
                    F.expr(f"sum(if(fold != {n}, resolved, 0)) AS resolved_without_{n}")
                    for n in range(n_folds)
                ],
            )
        )
        # Each column counts every request exactly once, so any column's totals give the global rate.
        totals = counts.groupBy("column_name").agg(
            F.sum("n_resolved") / F.sum("n_requests"), size_in_bytes(counts)
        )
        prior, n_bytes = None, dict.fromkeys(columns, 0)
        for column, prior, size in totals.collect():
            n_bytes[column] = size
        weighted_prior = double(prior) * smoothing

        def smooth_rate(n_resolved: str, n_requests: str) -> Column:
            return (F.col(n_resolved) + weighted_prior) / (
                F.col(n_requests) + smoothing
            )

        rates = counts.select(
            "column_name",
            "category_value",
            "n_requests",
            "n_resolved",
            double(prior).alias("prior"),
            (F.col("n_resolved") / F.col("n_requests")).alias("raw_rate"),
            smooth_rate("n_resolved", "n_requests").alias("encoded"),
            F.array(
                *[
                    smooth_rate(f"resolved_without_{fold}", f"requests_without_{fold}")
                    for fold in range(n_folds)
                ]
            ).alias("encoded_without_fold"),
        )
        return cls(rates, prior, n_bytes, list(columns), n_folds, seed)

    def save(self, store: Store) -> None:
        with store.new_bundle("category_rates") as bundle:
            bundle.write("rates", self.rates)
            bundle.write_settings(
                "settings",
                {name: value for name, value in vars(self).items() if name != "rates"},
            )

    @classmethod
    def load(cls, store: Store) -> CategoryRates:
        bundle = store.bundle("category_rates")
        return cls(
            bundle.read("rates", _RATES_SCHEMA), **bundle.read_settings("settings")
        )

    def encode(self, df: DataFrame, is_train: Column | None = None) -> DataFrame:
        """Add the target-encoded features, the unsmoothed ``district_rate`` and ``fold``.

        Null categories are treated as ``unknown``, and values unseen in training fall back to the prior.

        ``is_train`` marks the rows used for fitting. They are encoded out-of-fold to prevent target leakage.
        All other rows have a null fold and use the rates computed from all folds.
        """
        fold = random_fold("request_id", self.n_folds, self.seed)
        df = df.withColumn(
            "fold", F.when(F.lit(False) if is_train is None else is_train, fold)
        )
        prior = double(self.prior)
        encoding = F.coalesce(F.get("encoded_without_fold", "fold"), "encoded", prior)
        for column in self.columns:
            features = {ENCODED_COLUMNS[column]: encoding}
            if column == "district_id":
                features["district_rate"] = F.coalesce("raw_rate", prior)
            rates = self.rates.filter(f"column_name = '{column}'")
            joined_df = look_up(
                df,
                rates,
                fill_unknown(column) == F.col("category_value"),
                self.n_bytes[column],
            )
            df = joined_df.withColumns(features).drop(*self.rates.columns)
        return df
