"""Tests for the Spark session used to write tables with observed metrics."""

from pyspark.sql import functions as F

from citydesk.session import HUGE_METHOD_LIMIT, observed


def test_observed_sets_huge_method_limit_unless_already_configured(spark):
    session = spark.newSession()
    observed_df, _ = observed(session.range(3), {"n": F.count("*")})
    assert observed_df.sparkSession.conf.get(HUGE_METHOD_LIMIT) == "8000"
    assert session.conf.get(HUGE_METHOD_LIMIT, None) is None

    session.conf.set(HUGE_METHOD_LIMIT, "20000")
    observed_df, _ = observed(session.range(3), {"n": F.count("*")})
    assert observed_df.sparkSession.conf.get(HUGE_METHOD_LIMIT) == "20000"
