"""Helpers for features that require catalog tables. The session catalog is sufficient; no metastore is needed."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from citydesk.session import estimate_task_count

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


def quote_identifier(name: str) -> str:
    """Validate and quote a table name for SQL. The name may be qualified with a database and catalog."""
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
        raise ValueError(f"{name!r} is not the name of a table.")
    return ".".join(f"`{part}`" for part in name.split("."))


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its files and DataFrames remain usable."""
    table_name = f"citydesk_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BucketSpec:
    """A table layout bucketed and sorted by ``key``. Tables with the same spec can be joined without a shuffle."""

    key: str
    count: int

    @classmethod
    def for_rows(cls, key: str, n_rows: int) -> BucketSpec:
        """Create a spec with task-sized buckets for ``n_rows`` rows with a unique key."""
        return cls(key, min(estimate_task_count(n_rows), MAX_BUCKETS))

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket so that each bucket is written as a single file."""
        return df.repartition(self.count, self.key)

    def write(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write bucketed Parquet files from data already repartitioned by :meth:`place`."""
        with _temp_table_name(spark) as table_name:
            writer.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
                table_name, "parquet", path=path
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read files written with this spec through the catalog so that Spark is aware of their bucketing."""
        bucket_clause = f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.count} BUCKETS"
        with _temp_table_name(spark) as table_name:
            columns_ddl = schema.toNullable().toDDL()
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_clause} LOCATION {quote_literal(path)}"
            )
            return spark.table(table_name)
