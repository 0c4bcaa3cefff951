"""Versioned storage for job outputs.

Each output is written to a new directory (``<name>/v000001``, ``<name>/v000002``, ...) and is committed only once that
directory contains ``_SUCCESS``. An interrupted job therefore never exposes a partial table, a failed rerun leaves the
last committed version in place, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial
from itertools import islice
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from citydesk.session import run_in_parallel, observed, new_scratch_path
from citydesk.sources.catalog import BucketSpec
from citydesk.sources.files import Files

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
_VERSION_PATTERN = re.compile(r"v(\d{6,})")
# Spark must not write the success marker before the table's metadata files have been written.
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_MEASURES = "_measures.json"
_BUCKETS = "_buckets.json"

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
# Nulls are written as unquoted empty fields. A noncharacter ``nullValue`` stops a quoted "" from being read as null.
_CSV_NULL_SENTINEL = "￿"


def row_and_null_counts(columns: Sequence[str]) -> dict[str, Column]:
    """Build the ``n_rows`` and per-column ``<column>_nulls`` aggregates. NaN and empty strings do not count as null."""
    null_counts = {
        f"{column}_nulls": F.expr(f"count_if(`{column}` IS NULL)") for column in columns
    }
    return {"n_rows": F.count("*"), **null_counts}


class Store:
    """A versioned store of named tables, settings and models under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = Files(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the session's shared scratch space."""
        return cls(spark, new_scratch_path(spark))

    def child(self, name: str) -> Store:
        """Return a store rooted at the given subdirectory."""
        return Store(self.spark, f"{self.root}/{name}")

    def _numbers(self, name: str) -> list[int]:
        matches = map(
            _VERSION_PATTERN.fullmatch, self.files.names(f"{self.root}/{name}")
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def versions(self, name: str) -> Iterator[str]:
        """Return the paths of an output's committed versions, newest first."""
        paths = (self._folder(name, version) for version in self._numbers(name))
        return (path for path in paths if self.files.exists(f"{path}/{SUCCESS_MARKER}"))

    def has(self, name: str) -> bool:
        """Return whether an output has a committed version."""
        return any(self.versions(name))

    def path(self, name: str) -> str:
        """Return the path of an output's latest committed version."""
        for path in self.versions(name):
            return path
        raise FileNotFoundError(f"{self.root} holds no complete {name}.")

    def last_of(self, prefix: str) -> int:
        """Return the highest ``n`` for which the output ``<prefix><n>`` is committed, or 0 if there is none."""
        names = [
            name for name in self.files.names(self.root) if name.startswith(prefix)
        ]
        numbers = sorted(
            (int(name.removeprefix(prefix)) for name in names), reverse=True
        )
        return next((number for number in numbers if self.has(f"{prefix}{number}")), 0)

    def older_folders(self, name: str) -> list[str]:
        """Return the paths of all versions, committed or not, that precede the latest committed version."""
        paths = [self._folder(name, version) for version in self._numbers(name)]
        return paths[paths.index(self.path(name)) + 1 :]

    def require(self, names: Iterable[str]) -> None:
        """Raise ``FileNotFoundError`` if any of the named outputs has no committed version."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise FileNotFoundError(
                f"{self.root} holds no complete {', '.join(missing)}."
            )

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield the path of a new version and commit it if the block exits without an error."""
        path = self._folder(name, max(self._numbers(name), default=0) + 1)
        yield path
        if not self.files.exists(f"{path}/{SUCCESS_MARKER}"):
            self.files.write_text(f"{path}/{SUCCESS_MARKER}", "")
        log.debug("Published %s", path)

    @contextmanager
    def new_bundle(self, name: str) -> Iterator[Store]:
        """Yield a store for related outputs that are committed atomically, so readers see all of them or none."""
        with self.new_version(name) as path:
            yield Store(self.spark, path)

    def bundle(self, name: str) -> Store:
        """Return the latest committed version of a bundle."""
        return Store(self.spark, self.path(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        measures: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Write a table as Parquet and return a DataFrame backed by the written files.

        ``measures`` are numeric aggregate metrics saved with the table. They are collected by the write tasks, so they
        need no extra scan, and retried tasks are counted only once.
        """
        output_df = buckets.place(df) if buckets else df
        if measures:
            output_df, observation = observed(output_df, measures)
        writer = output_df.write.partitionBy(*partition_by).option(
            _SUCCESS_MARKER_CONF, False
        )
        with self.new_version(name) as path:
            if buckets:
                buckets.write(
                    output_df.sparkSession, writer, self.files.qualified(path)
                )
                layout = {
                    "buckets": asdict(buckets),
                    "schema": df.drop(*partition_by).schema.jsonValue(),
                }
                self.files.write_text(f"{path}/{_BUCKETS}", json.dumps(layout))
            else:
                writer.parquet(path)
            if measures:
                self.files.write_text(
                    f"{path}/{_MEASURES}", json.dumps(observation.get, indent=2)
                )
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        return stored_df.select(*df.columns) if partition_by else stored_df

    def measures(self, name: str) -> dict[str, Any]:
        """Return the metrics collected when a table was written, or an empty dict if there are none."""
        path = f"{self.path(name)}/{_MEASURES}"
        return json.loads(self.files.read_text(path)) if self.files.exists(path) else {}

    def _layout(self, name: str) -> dict[str, Any]:
        return json.loads(self.files.read_text(f"{self.path(name)}/{_BUCKETS}"))

    def buckets(self, name: str) -> BucketSpec:
        """Return a table's bucket spec, for writing another table that will be joined with it."""
        return BucketSpec(**self._layout(name)["buckets"])

    def read_bucketed(self, name: str, **partition: str) -> DataFrame:
        """Read a bucketed table so that joins can use its bucketing. For a partitioned table, specify one partition."""
        path = "/".join(
            [self.files.qualified(self.path(name)), *map("=".join, partition.items())]
        )
        df = self.buckets(name).read(
            self.spark, path, StructType.fromJson(self._layout(name)["schema"])
        )
        return df.select(
            "*", *[F.lit(value).alias(column) for column, value in partition.items()]
        )

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def write_table(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        return dict(
            zip(
                builders,
                run_in_parallel(
                    self.spark, [partial(write_table, name) for name in builders]
                ),
            )
        )

    def read(self, name: str, schema: str | StructType | None = None) -> DataFrame:
        """Read the latest committed version of a table."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table has not been written yet."""
        return self.spark.read.schema(schema).parquet(*islice(self.versions(name), 1))

    def once(
        self, name: str, build: Callable[[], DataFrame], schema: str | None = None
    ) -> DataFrame:
        """Read the table if it exists; otherwise call ``build`` and write the result with its row and null counts."""
        if self.has(name):
            return self.read(name, schema)
        df = build()
        return self.write(name, df, measures=row_and_null_counts(df.columns))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a table as CSV with a header, preserving quotes, line breaks, surrounding whitespace and nulls."""
        with self.new_version(name) as path:
            df.write.csv(
                path,
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
                **_CSV_OPTIONS,
            )

    def read_csv(self, name: str, schema: str) -> DataFrame:
        """Read a table written by :meth:`write_csv` using the given ``schema``."""
        # Only string columns can contain line breaks. Without them, disable multiLine to keep the files splittable.
        has_strings = any(
            isinstance(field.dataType, StringType)
            for field in StructType.fromDDL(schema)
        )
        return self.spark.read.csv(
            self.path(name),
            schema,
            multiLine=has_strings,
            nullValue=_CSV_NULL_SENTINEL,
            **_CSV_OPTIONS,
        )

    def write_settings(self, name: str, settings: Mapping[str, Any]) -> None:
        """Write a small set of fitted values or parameters as JSON."""
        with self.new_version(name) as path:
            self.files.write_text(
                f"{path}/settings.json", json.dumps(settings, indent=2)
            )

    def read_settings(self, name: str) -> dict[str, Any]:
        return json.loads(self.files.read_text(f"{self.path(name)}/settings.json"))

    def write_model(self, name: str, model: PipelineModel) -> None:
        with self.new_version(name) as path:
            model.save(path)

    def read_model(self, name: str) -> PipelineModel:
        return PipelineModel.load(self.path(name))
