"""Input tables, read from the catalog or from a folder with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citydesk.sources import schemas
from citydesk.sources.files import Files


def read_catalog_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Read the catalog table or view ``name`` and cast it to the schema declared for the input table ``table``."""
    schema = StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[table])
    return spark.table(name).select(
        [F.col(field.name).cast(field.dataType) for field in schema]
    )


class Tables:
    """Reads input tables with their declared schemas. Keyword arguments override individual tables with DataFrames."""

    def __init__(self, spark: SparkSession, folder: str, **replacements: DataFrame):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._replacements = replacements

    def replacing(self, **replacements: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(self.spark, self.folder, **{**self._replacements, **replacements})

    def named(self, **names: str) -> Tables:
        """Return a copy that reads the given tables from the catalog by name. Partition pruning still applies."""
        return self.replacing(
            **{
                table: read_catalog_table(self.spark, table, name)
                for table, name in names.items()
            }
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name in self._replacements:
            return self._replacements[name]
        return self.spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
            self.path(name)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream that also picks up newly arriving files."""
        path = self.path(name)
        if Files(self.spark, path).is_file(path):
            # The streaming file source accepts a directory or a glob pattern, but not a single file path.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)

    @property
    def requests(self) -> DataFrame:
        return self.read("requests")

    @property
    def model_scores(self) -> DataFrame:
        return self.read("model_scores")

    @property
    def weather(self) -> DataFrame:
        return self.read("weather")

    @property
    def holidays(self) -> DataFrame:
        return self.read("holidays")

    @property
    def districts(self) -> DataFrame:
        """The districts without their geometry columns, which no analysis needs."""
        return self.read("districts").drop(*schemas.GEOMETRY_COLUMNS)


def deduplicate_requests(requests: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per ``request_id`` with the given columns.

    Rows that share an id are exact duplicates, so any of them can be kept. Partial aggregation drops duplicates
    before the shuffle, and only the selected columns are shuffled.
    """
    return requests.select("request_id", *columns).dropDuplicates(["request_id"])
