"""Tests comparing approximate, sketch-based profiles with exact results."""

import numpy as np
import pytest

from citydesk.plans import profiling
from citydesk.plans.features_sql import RESOLUTION_LABELS
from tests.support import to_pandas, rows, sql


def test_monthly_cardinalities_are_within_five_percent(spark, rough):
    exact = sql(
        rough.folder,
        """SELECT coalesce(strftime(partition_date, '%Y-%m'), 'all'), count(*), count(DISTINCT request_id),
                  count(DISTINCT request_type), count(DISTINCT subtype),
                  count(DISTINCT (latitude, longitude)) FILTER (NOT isnan(latitude + longitude))
           FROM requests GROUP BY ROLLUP (strftime(partition_date, '%Y-%m'))""",
    ).rename_columns(list("abcdef"))
    for estimated, expected in zip(
        rows(profiling.approx_monthly_profile(spark, rough.folder)),
        rows(exact),
        strict=True,
    ):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.05)


def test_resolution_quantiles_are_observed_values_within_rank_error(spark, rough):
    statement = f"""
        SELECT DISTINCT request_id, coalesce(agency, 'unknown') AS agency, days_to_close
        FROM requests JOIN ({RESOLUTION_LABELS}) USING (request_id) WHERE closed_at IS NOT NULL"""
    days_by_agency = (
        to_pandas(sql(rough.folder, statement)).groupby("agency").days_to_close
    )
    result = to_pandas(
        profiling.approx_resolution_quantiles(spark, rough.folder)
    ).set_index("agency")
    assert len(result) == days_by_agency.ngroups
    for agency, days in days_by_agency:
        row, n = result.loc[agency], len(days)
        assert (row.n_closed, row.resolved_rate) == pytest.approx(
            (n, (days <= 7).mean())
        )
        for q, value in (
            (0.5, row.p50_days),
            (0.8, row.p80_days),
            (0.95, row.p95_days),
        ):
            assert np.isin(value, days)
            assert (days < value).sum() <= (q + 0.001) * n + 1
            assert (days <= value).sum() >= (q - 0.001) * n - 1
