from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from citydesk.operators.ranking import get_latest_records
from citydesk.session import checkpoint_dir, new_scratch_path
from citydesk.sources import changelog
from citydesk.sources.changelog import ChangeLog
from citydesk.sources.retention import superseded
from tests.support import rows


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark)


def test_cluster_session_requires_configured_checkpoint_dir():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(session)


def test_local_session_creates_checkpoint_dir_when_unset():
    folders = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    assert Path(checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))).is_dir()


def test_failed_write_keeps_last_committed_version_readable(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        store.write(
            "numbers",
            spark.range(9).filter(
                F.raise_error(F.concat(F.lit("stopped at "), "id")).isNull()
            ),
        )
    assert store.read("numbers").count() == 3
    store.write("numbers", spark.range(5))
    assert store.read("numbers").count() == 5


def test_bundle_is_committed_atomically(spark, store):
    with pytest.raises(InterruptedError), store.new_bundle("state") as bundle:
        bundle.write("first", spark.range(1))
        raise InterruptedError
    with pytest.raises(FileNotFoundError, match="state"):
        store.require(["state"])
    with store.new_bundle("state") as bundle:
        bundle.write_settings("second", {"x": 0.1 + 0.2, "name": "ação", "gap": None})
    assert store.bundle("state").read_settings("second") == {
        "x": 0.1 + 0.2,
        "name": "ação",
        "gap": None,
    }
    assert not store.bundle("state").has("first")


def test_csv_round_trip_preserves_values(spark, store):
    # Synthetic strings covering CSV edge cases.
    texts = [
        None,
        "",
        " ",
        'a, "b"',
        " two\nlines ",
        "a\r\nb",
        "\\N",
        "\\",
        '""',
        "#hash",
        "null",
        "ação 🎉",
        "\t",
    ]
    schema = "n int, text string, x double"
    records = [(n, text, None if n % 2 else n / 7) for n, text in enumerate(texts)]
    store.write_csv("texts", spark.createDataFrame(records, schema))
    assert rows(store.read_csv("texts", schema)) == records


def test_changelog_writes_only_changes_and_reads_latest_version(spark, store):
    schema = "k int, version int"
    table = ChangeLog(
        store,
        "keyed",
        schema,
        lambda changes: get_latest_records(changes, ["k"], ["version"]),
    )
    assert table.read().collect() == []
    for changes in ([(1, 1), (2, 5), (11, 1)], [(1, 2), (2, 4), (3, 1)], []):
        table.append(spark.createDataFrame(changes, schema))
    assert rows(table.read()) == [(1, 2), (2, 5), (3, 1), (11, 1)]
    assert [
        table.store.read(f"changes-{batch_number}").count()
        for batch_number in (1, 2, 3)
    ] == [3, 3, 0]
    assert superseded(store) == []


def test_changelog_deduplicates_aggregates_once_and_compacts_small_batches(
    spark, store, monkeypatch
):
    monkeypatch.setattr(changelog, "MERGE_EVERY", 2)
    table = ChangeLog(store, "keys", "k int")
    total = ChangeLog(
        store.child("derived"),
        "total",
        "k bigint",
        lambda df: df.agg(F.sum("k").alias("k")),
    )
    output_counts = []
    for keys in ([1, 1, 11], [1, 2, 2], [2, 3], [], [4, 11]):
        table.append_new(spark.createDataFrame(zip(keys), "k int"), "k")
        output_counts.append(len(changelog.list_covering_outputs(table.store)))
        if len(keys) == 2:
            total.follow(table, total.merge)
    assert output_counts == [1, 1, 2, 1, 2]
    assert (rows(table.read()), rows(total.read())) == (
        [(1,), (2,), (3,), (4,), (11,)],
        [(21,)],
    )
    superseded_names = ["changes-1", "changes-2", "changes-3", "changes-4", "merged-2"]
    assert superseded(table.store) == [
        f"{store.root}/keys/{name}" for name in superseded_names
    ]


def test_outlier_id_does_not_widen_key_range_filter(spark):
    batch = spark.range(99_000, 99_100).union(spark.range(5, 6))
    assert spark.range(100_000).filter(changelog.near(batch, "id")).count() == 101


def test_only_versions_older_than_current_are_superseded(store):
    stage = store.child("stage")
    for run in range(3):
        stage.write_settings("settings", {"run": run})
    with stage.new_version("settings") as uncommitted_path:
        stage.files.write_text(f"{uncommitted_path}/settings.json", "{}")
        assert superseded(store) == [
            f"{stage.root}/settings/v000002",
            f"{stage.root}/settings/v000001",
        ]
