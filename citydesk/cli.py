"""Command-line interface: ``citydesk <job> --input <folder> --output <folder>``. Also runs via ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from citydesk.functions.outcome import STUDY_YEARS, SplitYears
from citydesk.jobs import (
    backlog,
    demand,
    extraction,
    features,
    feed,
    feed_triage,
    models,
    priority,
    release,
    retraining,
    reviews,
    site_demand,
    study,
    warehouse,
)
from citydesk.models.classifiers import FULL_BUDGET, QUICK_BUDGET, TrainingBudget
from citydesk.plans.catalog import named_queries
from citydesk.priority.reviews import REASON_LABELS
from citydesk.priority.score import COMPONENTS, Weights
from citydesk.session import get_session
from citydesk.sources.retention import superseded
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables
from citydesk.streaming.demand import follow_daily_demand, follow_district_load
from citydesk.streaming.outcomes import follow_outcomes
from citydesk.streaming.priority import follow_priorities
from citydesk.streaming.runner import AVAILABLE_NOW, TriggerConfig
from citydesk.streaming.weather import follow_weather_alerts


def store_query(
    folder: str, store: Store, query: str, effort: TrainingBudget = FULL_BUDGET
) -> DataFrame:
    """Run a named query and store the result under its name. The training budget applies only to classifier queries."""
    query_fn = named_queries()[query]
    query_kwargs = (
        {"effort": effort} if "effort" in inspect.signature(query_fn).parameters else {}
    )
    return store.write(query, query_fn(store.spark, folder, **query_kwargs))


def describe_queries() -> list[str]:
    """List the named queries and their descriptions."""
    return [
        f"{name}: {inspect.getdoc(query)}" for name, query in named_queries().items()
    ]


# Each job's CLI options are derived from its function signature.
JOBS: dict[str, Callable[..., Any]] = {
    "load-warehouse": warehouse.load_warehouse,
    "extract-requests": extraction.copy_requests,
    "extract-territories": extraction.copy_territories,
    "ingest-weather": extraction.store_weather,
    "ingest-holidays": extraction.store_holidays,
    "load-feed": feed.load_feed,
    "merge-feed": feed.merge_feed,
    "profile": demand.profile_requests,
    "analyse-demand": demand.analyse_demand,
    "analyse-sites": site_demand.analyse_sites,
    "forecast": demand.forecast_demand,
    "forecast-districts": demand.forecast_districts,
    "build-features": features.build_features,
    "monitor-drift": features.monitor_drift,
    "train-models": models.train_on_stored_features,
    "release-model": release.release_model,
    "retrain": retraining.retrain_by_period,
    "prioritize": priority.prioritize,
    "triage": priority.triage_open_requests,
    "triage-feed": feed_triage.triage_feed,
    "review-weights": reviews.review_weights,
    "brief-boroughs": reviews.brief_boroughs,
    "replay-backlog": backlog.replay_backlog,
    "study": study.run_study,
    "follow-demand": follow_daily_demand,
    "follow-district-load": follow_district_load,
    "follow-outcomes": follow_outcomes,
    "follow-priorities": follow_priorities,
    "follow-weather": follow_weather_alerts,
    "query": store_query,
    "list-queries": describe_queries,
    "list-superseded": superseded,
}

_INPUT = {"--input": {"required": True, "help": "folder of the input tables"}}

# Maps each job parameter to its CLI options. Omitted options fall back to the job's defaults.
OPTION_GROUPS: dict[str, dict[str, dict[str, Any]]] = {
    "folder": _INPUT,
    "tables": {
        **_INPUT,
        "--requests-table": {
            "help": "read the requests from the catalog's table of this name"
        },
        "--warehouse": {
            "help": "read the requests from this output folder of load-warehouse"
        },
        "--weather-site": {
            "type": int,
            "help": "ingest this site's weather answers and use them as the weather",
        },
        "--holiday-country": {
            "help": "ingest the holiday answers and use this country's as the holidays"
        },
    },
    "store": {
        "--output": {"required": True, "help": "folder that results are published to"}
    },
    "query": {
        "query": {
            "choices": sorted(named_queries()),
            "metavar": "QUERY",
            "help": "see list-queries",
        }
    },
    "features_folder": {
        "--features-folder": {
            "required": True,
            "help": "output folder of build-features",
        }
    },
    "first_day": {"--first-day": {"type": date.fromisoformat}},
    "last_day": {"--last-day": {"type": date.fromisoformat}},
    "table_name": {"--table-name": {}},
    "loads": {
        "--load": {
            "dest": "loads",
            "action": "append",
            "nargs": 2,
            "type": date.fromisoformat,
            "metavar": "DAY",
        },
    },
    "labels": {
        "--label": {"action": "append", "nargs": 2, "metavar": ("COMPONENT", "LABEL")}
    },
    "label_length": {"--label-length": {"type": int}},
    "validation_start": {"--validation-start": {"type": date.fromisoformat}},
    "candidates": {
        "--candidates": {"nargs": "+", "choices": list(FULL_BUDGET.presets)}
    },
    "sites": {"--sites": {"nargs": "+", "type": int}},
    "country_code": {"--country-code": {}},
    "n_draws": {
        "--n-draws": {"type": int, "help": "how many random selections to compare with"}
    },
    "names": {"--names": {"nargs": "+", "choices": list(extraction.TERRITORY_NAMES)}},
    "calendar_years": {"--calendar-years": {"nargs": "+", "type": int}},
    "years": {
        "--train-year": {"type": int, "default": STUDY_YEARS.train},
        "--test-year": {"type": int, "default": STUDY_YEARS.test},
    },
    "effort": {
        "--quick": {
            "action": "store_true",
            "help": "start from small ensembles and a short search",
        },
        "--n-trees": {"type": int},
        "--n-rounds": {"type": int},
        "--n-trials": {"type": int},
        "--n-ensembles": {
            "type": int,
            "help": "how many ensembles the trials share; each is five fits",
        },
        "--max-train-rows": {
            "type": int,
            "help": "fit classifiers on a sample of this size",
        },
    },
    "weights": {
        "--weights": {
            "nargs": 4,
            "type": float,
            "metavar": tuple(name.upper() for name in COMPONENTS),
        }
    },
    "budget_percent": {"--budget-percent": {"type": float}},
    "model_name": {
        "--model-name": {"help": "whose predictions in model_scores to rank by"}
    },
    "pace": {
        "--every": {
            "help": "keep running and look for new files at this interval, such as '15 minutes'"
        },
        "--files-per-batch": {"type": int, "default": AVAILABLE_NOW.files_per_batch},
    },
    "seed": {"--seed": {"type": int}},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="citydesk",
        description="Analytics for a city's service desk on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters:
            for option, option_kwargs in OPTION_GROUPS.get(parameter, {}).items():
                subparser.add_argument(option, **option_kwargs)
    return parser


def _build_training_config(args: argparse.Namespace) -> TrainingBudget:
    fields = ("n_trees", "n_rounds", "n_trials", "n_ensembles", "max_train_rows")
    overrides = {field: getattr(args, field) for field in fields}
    return replace(
        QUICK_BUDGET if args.quick else FULL_BUDGET,
        **{field: value for field, value in overrides.items() if value},
    )


def _load_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    tables = Tables(spark, args.input)
    table_name = args.requests_table
    if args.warehouse:
        table_name = warehouse.open_warehouse(
            Store(spark, args.warehouse), table_name or warehouse.TABLE_NAME
        ).name
    if table_name:
        tables = tables.named(requests=table_name)
    return extraction.with_ingested(
        tables, Store(spark, args.output), args.weather_site, args.holiday_country
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the selected job and preview its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("citydesk").setLevel(logging.INFO)
    spark = get_session()

    factories = {
        "folder": lambda: args.input,
        "tables": lambda: _load_tables(spark, args),
        "store": lambda: Store(spark, args.output),
        "years": lambda: SplitYears(args.train_year, args.test_year),
        "effort": lambda: _build_training_config(args),
        "weights": lambda: args.weights and Weights(*args.weights),
        "labels": lambda: args.label and REASON_LABELS | dict(args.label),
        "pace": lambda: TriggerConfig(args.files_per_batch, args.every),
    }
    job = JOBS[args.job]
    job_kwargs = {
        parameter: (
            factories[parameter]()
            if parameter in factories
            else getattr(args, parameter, None)
        )
        for parameter in inspect.signature(job).parameters
    }
    result = job(
        **{
            parameter: value
            for parameter, value in job_kwargs.items()
            if value is not None
        }
    )
    if isinstance(result, DataFrame):
        result.show()
    elif isinstance(result, list):
        print(*result, sep="\n")
