"""A date-partitioned catalog table whose partitions can be reloaded.

Each load writes its partitions to a separate ``load-<n>`` folder and is committed only once that is complete. The
catalog then points each partition at the latest load that covered it. Files are never overwritten, so an interrupted
load has no effect, and a running query keeps reading the files it started with.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citydesk.operators.reshape import create_literal_table
from citydesk.session import run_in_parallel, materialize
from citydesk.sources.catalog import quote_identifier, quote_literal
from citydesk.sources.store import Store, row_and_null_counts

# Table properties: the table's storage folder, and the last load that its partitions reflect.
_FOLDER = "citydesk.folder"
_LOAD = "citydesk.load"


class DatePartitionedTable:
    """The catalog table ``name``, stored in ``store`` and partitioned by the date column ``day``.

    The constructor syncs the catalog with the stored data, so it also re-registers the table in a new session.
    """

    def __init__(
        self, store: Store, name: str, schema: str, day: str = "partition_date"
    ):
        self.spark = store.spark
        self.name = quote_identifier(name)
        self.day = day
        self.store = Store(store.spark, store.files.qualified(store.root))
        self.schema = StructType.fromDDL(schema)
        self._counts = row_and_null_counts(self.schema.names)
        self._days_schema = ", ".join(
            [f"{day} date", *[f"{count} bigint" for count in self._counts], "load int"]
        )
        self._update_catalog()

    def read(self, start_date: date = date.min, end_date: date = date.max) -> DataFrame:
        """Read an inclusive date range. Only the files in those partitions are listed or opened."""
        return (
            self.spark.table(self.name)
            .filter(self._within(start_date, end_date))
            .select(*self.schema.names)
        )

    def days(self) -> DataFrame:
        """Return each non-empty partition with its ``load`` number and the row and null counts taken at load time."""
        if last_load_id := self._last_load():
            return self.store.bundle(f"load-{last_load_id}").read(
                "days", self._days_schema
            )
        return create_literal_table(self.spark, [], self._days_schema)

    def load(
        self, source: DataFrame, start_date: date = date.min, end_date: date = date.max
    ) -> None:
        """Replace only the partitions in a date range with the source's rows. Dates the source lacks become empty."""
        in_range = self._within(start_date, end_date)
        load_id = self._last_load() + 1
        rows = source.filter(in_range).select(*self.schema.names)
        unchanged_stats = self.days().filter(~in_range)
        with self.store.new_bundle(f"load-{load_id}") as bundle:

            def write_rows() -> DataFrame:
                # Rebalancing writes a small partition as one file and splits a large one across tasks.
                return bundle.write(
                    "rows",
                    rows.hint("rebalance", self.day),
                    [self.day],
                    measures=self._counts,
                )

            def write_stats() -> DataFrame:
                return bundle.write(
                    "days",
                    self._count_days(rows)
                    .withColumn("load", F.lit(load_id))
                    .union(unchanged_stats),
                )

            _, stats = run_in_parallel(self.spark, [write_rows, write_stats])
            totals = (
                stats.filter(in_range)
                .agg(*[F.sum(count).alias(count) for count in self._counts])
                .fillna(0)
            )
            if totals.first().asDict() != bundle.measures("rows"):
                raise ValueError(
                    f"The source of {self.name} changed while it was being loaded."
                )
        self._update_catalog()

    def audit(self, start_date: date, end_date: date, *aggregates: Column) -> DataFrame:
        """Return daily counts and extra aggregates for a range. Raise if the counts differ from the stored ones."""
        actual = materialize(
            self._count_days(self.read(start_date, end_date), *aggregates)
        )
        expected = self.days().filter(self._within(start_date, end_date))
        actual_rows, expected_rows = (
            set(df.select(self.day, *self._counts).collect())
            for df in (actual, expected)
        )
        if mismatched_dates := sorted(
            {str(row[self.day]) for row in actual_rows ^ expected_rows}
        ):
            raise ValueError(
                f"{self.name} does not hold what was loaded for {', '.join(mismatched_dates)}."
            )
        return actual

    def _within(self, start_date: date, end_date: date) -> Column:
        return F.expr(
            f"`{self.day}` >= DATE '{start_date}' AND `{self.day}` <= DATE '{end_date}'"
        )

    def _count_days(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        return df.groupBy(self.day).agg(
            *[count.alias(name) for name, count in self._counts.items()], *aggregates
        )

    def _last_load(self) -> int:
        return self.store.last_of("load-")

    def _update_catalog(self) -> None:
        """Sync the catalog with the committed loads. Resumable if interrupted, as the load property is set last."""
        if not self.spark.catalog.tableExists(self.name):
            self.spark.sql(
                f"""CREATE TABLE {self.name} ({self.schema.toDDL()}) USING parquet PARTITIONED BY (`{self.day}`)
                    LOCATION {quote_literal(self.store.root)}
                    TBLPROPERTIES ('{_FOLDER}' = {quote_literal(self.store.root)}, '{_LOAD}' = '0')"""
            )
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        last_load_id = self._last_load()
        if properties.get(_FOLDER) != self.store.root:
            raise ValueError(
                f"The name {self.name} belongs to a table that is not kept in {self.store.root}."
            )
        if int(properties[_LOAD]) == last_load_id:
            return

        load_by_day = dict(
            self.days().select(F.col(self.day).cast("string"), "load").collect()
        )
        registered = {
            row[0].partition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        changed = {
            day: load
            for day, load in load_by_day.items()
            if load > int(properties[_LOAD])
        }
        folders = {
            load: self.store.bundle(f"load-{load}").path("rows")
            for load in set(changed.values())
        }
        locations = {
            day: "LOCATION " + quote_literal(f"{folders[load]}/{self.day}={day}")
            for day, load in changed.items()
        }
        partition_specs = {
            day: f"PARTITION (`{self.day}` = '{day}')"
            for day in (*registered, *changed)
        }

        self._alter(
            "ADD",
            [
                f"{partition_specs[day]} {locations[day]}"
                for day in changed.keys() - registered
            ],
        )
        for day in changed.keys() & registered:
            self._alter(f"{partition_specs[day]} SET", [locations[day]])
        self._alter(
            "DROP",
            [partition_specs[day] for day in registered - load_by_day.keys()],
            separator=", ",
        )
        self._alter("SET TBLPROPERTIES", [f"('{_LOAD}' = '{last_load_id}')"])

    def _alter(self, action: str, clauses: Iterable[str], separator: str = " ") -> None:
        if clauses_sql := separator.join(clauses):
            self.spark.sql(f"ALTER TABLE {self.name} {action} {clauses_sql}")
