import pytest

from citydesk.demand.territory import sample_map_points
from citydesk.features.labels import sample_by_year_and_outcome
from citydesk.plans.features_sql import CLASS_BALANCE
from tests.support import to_pandas, rows, sql

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_map_points_are_sampled_from_deduplicated_requests(rough):
    bbox_filter = (
        "latitude BETWEEN -23.2 AND -22.6 AND longitude BETWEEN -43.9 AND -43.0"
    )
    points = rows(
        sql(
            rough.folder,
            f"SELECT DISTINCT request_id, latitude, longitude FROM requests WHERE {bbox_filter}",
        )
    )
    sampled = rows(sample_map_points(rough.requests, n=1_000))
    assert len({row[0] for row in sampled}) == len(sampled) == 1_000
    assert set(sampled) <= {(*row, len(points)) for row in points}


def test_request_sample_is_stratified_by_year_and_outcome(rough):
    class_balance = to_pandas(sql(rough.folder, CLASS_BALANCE))
    stratum_sizes = {
        f"{row.opened_year}_1": row.n_resolved for row in class_balance.itertuples()
    }
    stratum_sizes |= {
        f"{row.opened_year}_0": row.n_delayed for row in class_balance.itertuples()
    }
    sampled = to_pandas(sample_by_year_and_outcome(rough.requests, n=5_000))
    assert len(sampled) == sampled.request_id.nunique() == 5_000
    for (stratum, size, quota), count in (
        sampled.groupby(["stratum", "stratum_size", "quota"]).size().items()
    ):
        assert (size, count) == (stratum_sizes[stratum], quota)
        assert abs(quota - 5_000 * size / sum(stratum_sizes.values())) < 1
