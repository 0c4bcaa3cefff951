"""Update the priority queue from the change feed and report changes to the selected requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.features.observed import WORKLOAD_FEATURES, build_raw_features
from citydesk.functions.chance import SEED
from citydesk.functions.outcome import STUDY_YEARS, SplitYears, is_closed
from citydesk.jobs.feed import current_requests, merge_feed
from citydesk.jobs.priority import rank_open_requests
from citydesk.jobs.stages import run_stage
from citydesk.models.classifiers import Classifier, Logistic
from citydesk.models.scorer import Scorer
from citydesk.priority.reviews import compare_queues
from citydesk.priority.score import BUDGET_PERCENT, DEFAULT_WEIGHTS, Weights
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables


def triage_feed(
    tables: Tables,
    store: Store,
    weights: Weights = DEFAULT_WEIGHTS,
    budget_percent: float = BUDGET_PERCENT,
    classifier: Classifier = Logistic(),
    years: SplitYears = STUDY_YEARS,
    seed: int = SEED,
) -> DataFrame:
    """Merge the change feed, rank open requests before and after, and report which entered or left the selection.

    A single ``scorer`` is trained on the snapshot only, then reloaded to score both queues. The ``merge``, ``model``,
    ``features`` and ``ranking`` stages each have a subfolder and are skipped once complete, so an interrupted run
    resumes, new messages do not trigger retraining, and changing the weights reruns only the ranking. The
    ``ranking/queues`` bundle publishes ``earlier``, ``current`` and the returned ``changes`` atomically.
    """
    merge_store, model_store, feature_store, ranking_store = map(
        store.child, ["merge", "model", "features", "ranking"]
    )

    def fit_scorer() -> None:
        raw_features = model_store.write(
            "observed", build_raw_features(tables, ~is_closed() | years.is_train())
        )
        Scorer.fit(raw_features, years.is_train(), classifier, model_store, seed)

    def build_merged_features() -> None:
        merged_tables = tables.replacing(requests=current_requests(merge_store))
        feature_store.write(
            "observed",
            build_raw_features(merged_tables, ~is_closed(), has_copies=False),
        )

    def publish_queues() -> None:
        scorer = Scorer.load(model_store)

        def build_queue(stage_store: Store) -> DataFrame:
            return rank_open_requests(
                scorer,
                stage_store.read("observed"),
                weights,
                budget_percent,
                list(WORKLOAD_FEATURES),
            )

        with ranking_store.new_bundle("queues") as bundle:
            queues = bundle.write_all(
                {
                    "earlier": lambda: build_queue(model_store),
                    "current": lambda: build_queue(feature_store),
                }
            )
            bundle.write(
                "changes",
                compare_queues(queues["earlier"], queues["current"].drop("p_delay")),
            )

    feed_fingerprint = (
        tables.read("request_feed")
        .agg(F.count("*"), F.max("feed_id"), F.sum(F.hash("feed_id")))
        .first()
    )
    merge_stage = run_stage(
        merge_store, lambda: merge_feed(tables, merge_store), *feed_fingerprint
    )
    model_stage = run_stage(model_store, fit_scorer, classifier, years, seed)
    feature_stage = run_stage(feature_store, build_merged_features, merge_stage)
    run_stage(
        ranking_store,
        publish_queues,
        model_stage,
        feature_stage,
        weights,
        float(budget_percent),
    )
    return ranking_store.bundle("queues").read("changes")
