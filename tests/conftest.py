import os
from pathlib import Path

import pytest

from citydesk.jobs.features import FeatureSet, build_features
from citydesk.session import CHECKPOINT_DIR, get_session
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables
from tests.support import copy_tables

# The session time zone observes daylight saving time, which must not affect any result.
SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
}

# Synthetic data quality issues. Each change depends only on the id, so duplicate rows stay identical.
# The hot timestamp falls in a daylight saving gap, so it does not exist in the session time zone.
DIRTY_DATA_SQL = {
    "requests": """
        WITH changed AS (
            SELECT * EXCLUDE (shift) REPLACE (
                CASE request_id % 9 WHEN 0 THEN NULL WHEN 1 THEN '57' WHEN 2 THEN '57' ELSE district_id END
                    AS district_id,
                if(request_id % 17 = 0, NULL, request_type) AS request_type,
                if(request_id % 19 = 0, NULL, subtype) AS subtype,
                if(request_id % 23 = 0, 'NaN', longitude) AS longitude,
                opened_at + shift AS opened_at, closed_at + shift AS closed_at)
            FROM (
                SELECT *, if(request_id % 5 = 0, TIMESTAMP '2024-03-10 02:30:00' - opened_at,
                             to_microseconds(request_id % 2)) AS shift
                FROM requests))
        SELECT * EXCLUDE (copy_number) FROM (
            SELECT *, unnest(range(if(request_id % 4001 = 0, 1000, 1))) AS copy_number FROM changed)""",
    "model_scores": """
        SELECT * REPLACE (if(request_id % 3 = 0, 0.5, y_proba) AS y_proba)
        FROM (SELECT * FROM model_scores UNION ALL SELECT * FROM model_scores WHERE request_id % 7 = 0)""",
    "request_feed": """
        SELECT * REPLACE (if(feed_id % 3 = 0, (SELECT min(request_id) FROM requests), request_id) AS request_id)
        FROM request_feed""",
    "weather": """
        SELECT * REPLACE (if(day(weather_date) = 9, NULL, precipitation_sum) AS precipitation_sum) FROM weather""",
    "holidays": "SELECT * FROM holidays UNION ALL SELECT * FROM holidays",
    "districts": "SELECT * REPLACE (if(district_id = '3', 'unknown', district_id) AS district_id) FROM districts",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_settings = {
        key: str(tmp_path_factory.mktemp("shared"))
        for key in (CHECKPOINT_DIR, "spark.sql.warehouse.dir")
    }
    session = get_session("local[*]", SPARK_SETTINGS | dir_settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data() -> Path:
    """The folder that holds the sample tables, one subfolder per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "output")


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins so that tiny inputs run like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample(spark, data) -> Tables:
    """Sample tables with enough requests to train a model."""
    return Tables(spark, data / "sf0.01")


@pytest.fixture(scope="session")
def small_sample(spark, data) -> Tables:
    return Tables(spark, data / "sf0.001")


@pytest.fixture(scope="session")
def rough(spark, data, tmp_path_factory) -> Tables:
    """Sample tables with hot keys, many duplicates, extra nulls and sub-second timestamps."""
    return Tables(
        spark,
        copy_tables(
            data / "sf0.01", tmp_path_factory.mktemp("rough"), **DIRTY_DATA_SQL
        ),
    )


@pytest.fixture(scope="session")
def feature_set(spark, sample) -> FeatureSet:
    return build_features(sample, Store.scratch(spark))
