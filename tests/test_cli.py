import inspect

import pytest

from citydesk import cli
from citydesk.functions.outcome import SplitYears
from citydesk.plans import territory_sql
from citydesk.priority.score import Weights
from tests.support import assert_results_equal, sql


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help_and_an_option_for_each_required_parameter(job, capsys):
    parameters = inspect.signature(cli.JOBS[job]).parameters.values()
    assert {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    } <= set(cli.OPTION_GROUPS)
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    assert f"usage: citydesk {job}" in capsys.readouterr().out


def test_list_queries_prints_descriptions(spark, capsys):
    cli.main(["list-queries"])
    assert "area_density: Requests per square kilometre" in capsys.readouterr().out


def test_named_query_writes_result_to_store(small_sample, store):
    cli.main(
        [
            "query",
            "area_density",
            "--input",
            small_sample.folder,
            "--output",
            store.root,
        ]
    )
    assert_results_equal(
        store.read("area_density"), sql(small_sample.folder, territory_sql.AREA_DENSITY)
    )


def test_extract_requests_filters_by_date_range(small_sample, store):
    path_args = ["--input", small_sample.folder, "--output", store.root]
    cli.main(
        [
            "extract-requests",
            *path_args,
            "--first-day",
            "2024-02-01",
            "--last-day",
            "2024-02-29",
        ]
    )
    february_sql = "SELECT * FROM requests WHERE date_trunc('month', partition_date) = '2024-02-01'"
    assert_results_equal(
        store.read("requests_2024-02-01_2024-02-29"),
        sql(small_sample.folder, february_sql),
    )


def test_cli_options_map_to_job_parameters(store, monkeypatch):
    received = {}

    def job(store, effort=None, weights=None, budget_percent=20, years=None, seed=42):
        """Record the parameters."""
        received.update(
            trials=effort.n_trials,
            weights=weights,
            budget=budget_percent,
            years=years,
            seed=seed,
        )

    monkeypatch.setitem(cli.JOBS, "record", job)
    cli.main(
        f"record --output {store.root} --n-trials 3 --weights 1 0 0 0 --budget-percent 5 --test-year 2025".split()
    )
    assert received == {
        "trials": 3,
        "weights": Weights(1, 0, 0, 0),
        "budget": 5,
        "years": SplitYears(2023, 2025),
        "seed": 42,
    }
