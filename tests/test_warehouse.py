"""Tests for the requests catalog table, bucketed outputs and write metrics, using synthetic data."""

import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from citydesk import cli
from citydesk.jobs.warehouse import load_warehouse, open_warehouse
from citydesk.sources.catalog import BucketSpec
from citydesk.sources.files import Files
from citydesk.sources.retention import superseded
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables
from citydesk.sources.warehouse import DatePartitionedTable
from tests.support import (
    assert_results_equal,
    count_jobs,
    append_input_file,
    physical_plan,
    make_request,
    rows,
)

DAYS = ["2024-01-31", "2024-02-01", "2024-02-29", "2024-03-01", "2025-01-01"]
FEBRUARY = date(2024, 2, 1), date(2024, 2, 29)


@pytest.fixture
def name() -> str:
    return f"requests_{uuid.uuid4().hex}"


@pytest.fixture
def source(spark, tmp_path) -> Tables:
    records = [
        make_request(
            n, DAYS[n % 5], agency=[None, "", "a"][n % 3], latitude=float("nan")
        )
        for n in range(20)
    ]
    append_input_file(tmp_path / "input", "requests", [*records, records[1]])
    return Tables(spark, tmp_path / "input")


def list_partition_files(store: Store, day: str) -> list[Path]:
    return list(Path(store.root).rglob(f"partition_date={day}/*.parquet"))


def stop(*_):
    raise InterruptedError


def test_load_overwrites_only_partitions_in_range_and_clears_those_missing_from_source(
    spark, source, store, name
):
    table = open_warehouse(store, name)
    assert table.read().isEmpty()
    table.load(source.requests)
    revised_df = source.requests.filter(F.col("partition_date") != DAYS[2]).withColumn(
        "agency", F.lit("new")
    )
    table.load(revised_df, *FEBRUARY)
    in_february = F.col("partition_date").between(*FEBRUARY)
    expected = source.requests.filter(~in_february).union(
        revised_df.filter(in_february)
    )
    assert_results_equal(table.read(), expected)
    assert [
        row[1:]
        for row in rows(
            table.days().select("partition_date", "n_rows", "agency_nulls", "load")
        )
    ] == [(4, 2, 1), (5, 0, 2), (4, 2, 1), (4, 1, 1)]
    spark.sql(f"DROP TABLE {name}")
    assert_results_equal(open_warehouse(store, name).read(), expected)
    assert superseded(store) == []


@pytest.mark.parametrize(
    ("owner", "step"), [(Store, "measures"), (DatePartitionedTable, "_alter")]
)
def test_interrupted_load_leaves_table_unchanged_and_rerun_adds_no_duplicates(
    source, store, name, monkeypatch, owner, step
):
    table = open_warehouse(store, name)
    table.load(source.requests, *FEBRUARY)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, stop)
        table.load(source.requests)
    assert table.read().count() == 9
    audit = load_warehouse(source, store, name).select(
        "n_rows", "n_requests", "latitude_nulls", "table_rows"
    )
    assert rows(audit) == [*[(4, 4, 0, 21)] * 3, (5, 4, 0, 21)]


def test_audit_fails_on_partition_row_count_mismatch(source, store, name):
    load_warehouse(source, store, name)
    [file] = list_partition_files(store, DAYS[1])
    pq.write_table(pq.ParquetFile(file).read()[:1], file.with_name("stray.parquet"))
    store.spark.catalog.refreshTable(name)
    with pytest.raises(ValueError, match=DAYS[1]):
        load_warehouse(source, store, name, loads=[])


def test_rejects_conflicting_or_invalid_table_name(store, name):
    open_warehouse(store, name)
    with pytest.raises(ValueError, match="belongs to"):
        open_warehouse(store.child("elsewhere"), name)
    with pytest.raises(ValueError, match="not the name"):
        open_warehouse(store, "a; b")


def test_cli_loads_partitions_readable_by_downstream_jobs(source, store, name):
    output_args = ["--output", store.root]
    cli.main(
        [
            "load-warehouse",
            "--input",
            source.folder,
            *output_args,
            "--table-name",
            name,
            "--load",
            *DAYS[1:3],
        ]
    )
    warehouse_args = ["--warehouse", store.root, "--requests-table", f"{name}_again"]
    cli.main(["extract-requests", "--input", "/nowhere", *output_args, *warehouse_args])
    assert store.measures("requests_2023-01-01_2024-12-31")["n_rows"] == 9


def test_write_metrics_are_collected_without_extra_spark_job(spark, source, store):
    requests = source.requests.select("agency", "latitude")
    assert count_jobs(spark, lambda: store.once("copy", lambda: requests)) == 1
    assert store.measures("copy") == {
        "n_rows": 21,
        "agency_nulls": 7,
        "latitude_nulls": 0,
    }
    store.once("nothing", lambda: requests.filter("false"))
    assert store.measures("nothing") == {
        "n_rows": 0,
        "agency_nulls": 0,
        "latitude_nulls": 0,
    }


def test_classifier_fitted_after_observed_write_is_serializable(spark, source, store):
    store.once("copy", lambda: source.requests)
    train_df = spark.range(20).select(
        array_to_vector(F.array("id")).alias("features"), F.expr("id % 2 AS label")
    )
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 20
    )


def test_write_is_not_committed_until_metrics_are_saved(source, store, monkeypatch):
    monkeypatch.setattr(Files, "write_text", stop)
    with pytest.raises(InterruptedError):
        store.once("copy", lambda: source.requests)
    assert not store.has("copy")


def test_matching_buckets_join_without_shuffle_and_leave_no_catalog_entries(
    spark, store, like_a_cluster
):
    n_tables = spark.sql("SHOW TABLES").count()
    left_df = spark.range(1000).selectExpr(
        "id", "if(id % 2 = 0, 'even', 'odd') AS side", "-id AS negative"
    )
    store.write(
        "left", left_df, ["side"], BucketSpec("id", 5), {"n_rows": F.count("*")}
    )
    store.write(
        "right",
        spark.range(0, 2000, 3).selectExpr("id", "id * id AS square"),
        buckets=store.buckets("left"),
    )
    joined_df = store.read_bucketed("left", side="even").join(
        store.read_bucketed("right"), "id"
    )
    assert "SortMergeJoin" in physical_plan(
        joined_df
    ) and "Exchange" not in physical_plan(joined_df)
    assert rows(joined_df) == [(n, -n, "even", n * n) for n in range(0, 1000, 6)]
    assert (
        store.measures("left") == {"n_rows": 1000}
        and store.read_bucketed("left", side="neither").isEmpty()
    )
    assert spark.sql("SHOW TABLES").count() == n_tables
