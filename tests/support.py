"""Test helpers for comparing results and building small input directories. All generated rows are synthetic."""

from __future__ import annotations

import io
import math
import uuid
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citydesk.sources import schemas


def sql(input_dir: Path, query: str) -> pa.Table:
    """Run a DuckDB query over the tables in an input directory."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def copy_tables(source: Path, target: Path, **overrides: str) -> Path:
    """Copy the input tables, replacing each one in ``overrides`` with the result of its query over the source."""
    Path(target).mkdir(parents=True, exist_ok=True)
    for name in schemas.SCHEMAS_BY_TABLE:
        pq.write_table(
            sql(source, overrides.get(name, f"SELECT * FROM {name}")),
            Path(target) / f"{name}.parquet",
        )
    return target


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    return _to_arrow(result).to_pandas()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float columns first and float columns last."""
    table = _to_arrow(result)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_results_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(rows(actual), rows(expected)):
        assert row == expected_row or all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row)
        ), f"{row} != {expected_row}"


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-3) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_jobs(spark, action) -> int:
    """Call ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        subplans = [node.plan()] if node.nodeName().endswith("QueryStage") else []
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(sum_shuffle_records, children + subplans)
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def clear_executor_storage(spark):
    """Simulate executor loss by discarding all shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC from average ranks."""
    labels = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def append_input_file(
    input_dir: Path, table_name: str, records: list[dict] | pa.Table
) -> None:
    """Append one Parquet file to an input table. Columns missing from a record are null."""
    schema = to_arrow_schema(StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[table_name]))
    table = (
        records
        if isinstance(records, pa.Table)
        else pa.Table.from_pylist(records, schema)
    )
    target = Path(input_dir) / f"{table_name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    # Spark ignores names that start with an underscore, so a running stream never reads a partially written file.
    pq.write_table(table, target / "_landing")
    (target / "_landing").rename(
        target / f"part-{len(list(target.iterdir())):04d}.parquet"
    )


def make_request(
    request_id: int, opened: str, closed: str | None = None, **fields
) -> dict:
    """Build a ``requests`` row. The partition date is the date it was opened unless overridden in ``fields``."""
    return {
        "request_id": request_id,
        "opened_at": datetime.fromisoformat(opened),
        "closed_at": closed and datetime.fromisoformat(closed),
        "partition_date": date.fromisoformat(opened[:10]),
        **fields,
    }
