"""Helpers for reviewing the priority queue: weight selection, score explanations and queue comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from citydesk.functions.numeric import fast_round
from citydesk.functions.text import fill_unknown, map_labels, truncate_label
from citydesk.operators.lookup import look_up
from citydesk.operators.membership import KeySet
from citydesk.operators.ranking import rank_rows
from citydesk.priority.score import COMPONENTS, Weights
from citydesk.session import materialize
from citydesk.sources.tables import deduplicate_requests

# Display labels for the score components.
REASON_LABELS = {
    "p_delay": "Delay risk",
    "urgency": "Urgency",
    "equity": "Territorial equity",
    "context": "Weather context",
}
MAX_LABEL_LENGTH = 60


def select_best_scenario(scenarios: Sequence[Row], base_weights: Weights) -> Row:
    """Return the best weight sweep scenario, ranked by planning areas covered and then by true positives.

    Ties are broken by the smallest deviation from the base weights, then component order, then the lower weight.
    """

    def sort_key(row: Row) -> tuple:
        deviation = round(
            abs(row.weight_percent - 100 * getattr(base_weights, row.component)), 9
        )
        return (
            -row.n_areas,
            -row.hits,
            deviation,
            COMPONENTS.index(row.component),
            row.weight_percent,
        )

    return min(scenarios, key=sort_key)


def with_main_reason(
    queue: DataFrame, weights: Weights, labels: Mapping[str, str] = REASON_LABELS
) -> DataFrame:
    """Add each score's largest contributor as ``main_component``, with its ``main_share`` and ``reason`` label.

    Ties are broken by component order.
    """
    contributions = [
        fast_round(F.col(name) * weight) for name, weight in asdict(weights).items()
    ]
    max_contribution = F.greatest(*contributions)
    main_component = F.element_at(
        F.lit(list(COMPONENTS)),
        F.array_position(F.array(*contributions), max_contribution).cast("int"),
    )
    with_component = queue.withColumns(
        {
            "main_component": main_component,
            "main_share": F.try_divide(max_contribution, sum(contributions)),
        }
    )
    return with_component.withColumn("reason", map_labels("main_component", labels))


def borough_lists(
    queue: DataFrame,
    requests: DataFrame,
    districts: DataFrame,
    weights: Weights,
    labels: Mapping[str, str] = REASON_LABELS,
    label_length: int = MAX_LABEL_LENGTH,
) -> DataFrame:
    """Rank a stored queue's selected requests within each borough, adding type labels and the main selection reason."""
    selected = queue.filter("selected").select(
        "request_id", "priority_rank", *COMPONENTS
    )
    matched_requests = KeySet(selected.select("request_id")).matching(requests)
    enriched = selected.join(
        deduplicate_requests(
            matched_requests, "district_id", "request_type", "subtype"
        ),
        "request_id",
    )
    with_borough = look_up(
        enriched, districts.select("district_id", "borough"), "district_id"
    )
    ranked = rank_rows(
        materialize(with_borough.withColumn("borough", fill_unknown("borough"))),
        ["priority_rank"],
        ["borough"],
    )
    return with_main_reason(ranked, weights, labels).select(
        "request_id",
        "borough",
        F.col("position").alias("borough_rank"),
        "priority_rank",
        truncate_label("request_type", label_length).alias("type_label"),
        truncate_label("subtype", label_length).alias("subtype_label"),
        "main_component",
        "main_share",
        "reason",
    )


def compare_queues(previous_queue: DataFrame, current_queue: DataFrame) -> DataFrame:
    """Return one row per request in either ranked queue, with the current columns and the change in selection status.

    ``queue_change`` is ``stayed``, ``entered``, ``displaced`` (still open) or ``closed``, or null if the request
    was selected in neither queue.
    """
    previous_ranks = previous_queue.selectExpr(
        "request_id", "priority_rank AS previous_rank", "selected AS was_selected"
    )
    joined = previous_ranks.join(current_queue, "request_id", "full").fillna(
        False, ["was_selected", "selected"]
    )
    was_selected = F.col("was_selected")
    selected = F.col("selected")
    is_open = F.col("priority_rank").isNotNull()
    queue_change = F.when(
        selected, F.when(was_selected, "stayed").otherwise("entered")
    ).when(was_selected, F.when(is_open, "displaced").otherwise("closed"))
    return joined.select(
        "request_id",
        F.col("previous_rank").isNotNull().alias("was_open"),
        is_open.alias("is_open"),
        "previous_rank",
        *current_queue.drop("request_id", "selected").columns,
        was_selected,
        selected,
        queue_change.alias("queue_change"),
    )
