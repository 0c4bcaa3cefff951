"""Priority scoring: a weighted sum of delay risk, urgency, territorial equity and weather context.

Ranking by delay risk alone would keep deprioritizing historically underserved districts, so the equity component
raises their scores. The input is a *signals* DataFrame with one row per request and the ``SIGNAL_COLUMNS``. All signals
except ``y_proba`` and the flags are min-max scaled, so both raw and standardized features are accepted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass, fields
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.numeric import min_max_scale, fast_round
from citydesk.operators.ranking import rank_rows
from citydesk.session import materialize, materialize_columns

SIGNAL_COLUMNS = (
    "y_proba",
    "subtype_encoded",
    "district_rate",
    "is_extreme_rain",
    "is_extreme_heat",
    "precipitation_sum",
)

# Weights of the inputs to the weather context component.
CONTEXT_WEIGHTS = {"is_extreme_rain": 0.35, "is_extreme_heat": 0.35, "wetness": 0.30}

# Percentage of requests that can be prioritized.
BUDGET_PERCENT = 20


@dataclass(frozen=True)
class Weights:
    """Weights of the priority score components."""

    p_delay: float = 0.40
    urgency: float = 0.20
    equity: float = 0.25
    context: float = 0.15

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0:
            raise ValueError(f"Weights cannot be negative: {self}.")

    def with_share(self, component: str, share: float) -> Weights:
        """Return new weights with ``component`` set to ``share`` and the others scaled so that the total is 1."""
        others = {
            name: weight for name, weight in asdict(self).items() if name != component
        }
        total = sum(others.values()) or 1.0
        return Weights(
            **{component: share},
            **{name: weight * (1 - share) / total for name, weight in others.items()},
        )


DEFAULT_WEIGHTS = Weights()
COMPONENTS = tuple(field.name for field in fields(Weights))


def weighted_sum(weights: dict[str, float | Column]) -> Column:
    """Return the weighted sum of the named columns, added in the given order."""
    return reduce(add, [F.col(name) * weight for name, weight in weights.items()])


def _build_scaling_steps(weights: Weights) -> list[dict[str, Column]]:
    """Return the expressions to scale at each step. Later steps depend on the scaled output of earlier ones."""
    return [
        {
            "urgency": 1 - F.col("subtype_encoded"),
            "equity": 1 - F.col("district_rate"),
            "wetness": F.col("precipitation_sum"),
        },
        {"context": weighted_sum(CONTEXT_WEIGHTS)},
        {"priority_score": weighted_sum(asdict(weights))},
    ]


@dataclass(frozen=True)
class PriorityScaler:
    """Component weights and min-max ranges. Once fitted, the scaler scores each request independently."""

    weights: Weights
    ranges: dict[str, Sequence[float | None]]

    @classmethod
    def fit(
        cls, signals: DataFrame, weights: Weights = DEFAULT_WEIGHTS
    ) -> PriorityScaler:
        """Fit the min-max ranges on ``signals``, which is scanned once per scaling step."""
        scaler = cls(weights, {})
        df = _with_delay_risk(signals)
        for step in _build_scaling_steps(weights):
            range_exprs = [
                F.array(F.min(expr), F.max(expr)).alias(name)
                for name, expr in step.items()
            ]
            scaler.ranges.update(df.agg(*range_exprs).first().asDict())
            df = scaler._rescaled(df, step)
        return scaler

    @classmethod
    def from_settings(cls, settings: dict) -> PriorityScaler:
        return cls(Weights(**settings["weights"]), settings["ranges"])

    def apply(self, signals: DataFrame) -> DataFrame:
        """Add the four components and ``priority_score``. Values outside the fitted ranges are not clipped."""
        scored_df = reduce(
            self._rescaled,
            _build_scaling_steps(self.weights),
            _with_delay_risk(signals),
        )
        return scored_df.withColumn(
            "priority_score", fast_round(F.col("priority_score"))
        ).drop("wetness")

    def _rescaled(self, df: DataFrame, step: dict[str, Column]) -> DataFrame:
        return df.withColumns(
            {
                name: min_max_scale(
                    expr, *self.ranges[name], constant=_get_constant_fallback(name)
                )
                for name, expr in step.items()
            }
        )


def _get_constant_fallback(name: str) -> float:
    """Return the scaled value of a constant column: 0.5 (neutral) for a component, 0 (no priority) for the score."""
    return 0.0 if name == "priority_score" else 0.5


def _with_delay_risk(signals: DataFrame) -> DataFrame:
    return signals.withColumn("p_delay", 1 - F.col("y_proba"))


def score_requests(signals: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Score requests relative to each other. The input is materialized, so the result is cheap to reuse."""
    signals = materialize_columns(signals)
    return PriorityScaler.fit(signals, weights).apply(signals)


def score_by_day(
    signals: DataFrame, day_column: str, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score requests relative to others from the same day. ``signals`` is scanned once per scaling step."""
    df = _with_delay_risk(signals)
    for step in _build_scaling_steps(weights):
        range_exprs = [
            F.array(F.min(expr), F.max(expr)).alias(f"_{name}")
            for name, expr in step.items()
        ]
        scaled_columns = {}
        for name, expr in step.items():
            low = F.col(f"_{name}")[0]
            high = F.col(f"_{name}")[1]
            scaled_columns[name] = F.when(
                low < high, (expr - low) / (high - low)
            ).otherwise(_get_constant_fallback(name))
        ranges_df = F.broadcast(materialize(df.groupBy(day_column).agg(*range_exprs)))
        df = (
            df.join(ranges_df, day_column)
            .withColumns(scaled_columns)
            .drop(*ranges_df.columns[1:])
        )
    return df.withColumn("priority_score", fast_round(F.col("priority_score"))).drop(
        "wetness"
    )


def priority_order() -> list[Column]:
    """Return the queue sort order: descending score, with ties broken by ascending request ID."""
    return [F.desc("priority_score"), F.col("request_id")]


def compute_budget_size(n_requests: int, budget_percent: float) -> int:
    """Return the number of requests that fit within the budget, rounded down."""
    if not 0 <= budget_percent <= 100:
        raise ValueError(
            f"A budget of {budget_percent}% is not a share of the requests."
        )
    return int(n_requests * budget_percent // 100)


def rank_queue(
    scored_df: DataFrame,
    budget_percent: float | Column = BUDGET_PERCENT,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``priority_rank`` and flag each group's top ``budget_percent`` as ``selected``, rounded down even on ties."""
    return select_within_budget(
        rank_rows(scored_df, priority_order(), partition_by), budget_percent
    )


def select_within_budget(
    ranked_df: DataFrame, budget_percent: float | Column
) -> DataFrame:
    """Replace ``position`` and ``group_size`` with ``priority_rank`` and a ``selected`` flag for rows within budget."""
    is_selected = F.col("position") * 100 <= F.col("group_size") * budget_percent
    return (
        ranked_df.withColumn("selected", is_selected)
        .withColumnRenamed("position", "priority_rank")
        .drop("group_size")
    )
