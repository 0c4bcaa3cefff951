"""Helpers for materializing intermediate tables on shared storage and joining them back to the documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.llm.batches import sanitize_text
from citydesk.operators.lookup import is_broadcastable, size_in_bytes
from citydesk.session import new_scratch_path
from citydesk.sources.files import Files

Materializer = Callable[[DataFrame], DataFrame]

ROWS_PER_LANE = 50_000
# Writer options for multi-megabyte rows. By default, Parquet buffers 100 rows before checking their size.
LARGE_ROWS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(2**22),
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_PROBES_PER_LANE = 20
# Caps the size of the hot key broadcast. Keys beyond this limit have too small a share of the rows to cause skew.
_MAX_HOT_KEYS = 500_000
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it is computed once and survives executor loss.

    Upstream shuffle files are no longer needed after the write, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    previous_setting = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession, **options: str) -> Iterator[Materializer]:
    """Yield a materializer like :func:`stored` whose tables are deleted when the context exits."""
    with Files.working_folder(spark) as temp_dir:
        yield lambda df: stored(df, f"{temp_dir}/{uuid.uuid4().hex}", **options)


def text_hash() -> Column:
    """Return a 64-bit text hash. Sufficient for millions of texts; for a whole corpus use :func:`with_text_keys`."""
    return F.xxhash64(sanitize_text())


def _unique_column_name(name: str, *tables: DataFrame) -> str:
    existing_names = {column.lower() for table in tables for column in table.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Find keys with too many rows for one task and the number of salts each needs. Sampling only affects balance."""
    fraction = min(1.0, _PROBES_PER_LANE / ROWS_PER_LANE)
    n_salts = F.ceil(F.count("*") / (fraction * ROWS_PER_LANE)).alias("n_lanes")
    salt_counts = rows.select(key).sample(fraction, seed=0).groupBy(key).agg(n_salts)
    return stored(
        salt_counts.filter("n_lanes > 1")
        .orderBy(F.desc("n_lanes"))
        .limit(_MAX_HOT_KEYS)
    )


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, how: str, salt_source: Column
) -> DataFrame:
    """Run a shuffle join that splits each hot key into salt buckets of about ``ROWS_PER_LANE`` rows.

    ``salt_source`` is an integer that varies among the rows of one key. The ``table`` row for that key is replicated
    to every bucket.
    """
    salt_col = _unique_column_name("_lane", rows, table)
    hot_keys = F.broadcast(_find_hot_keys(rows, key).toDF(key, salt_col))
    n_salts = F.coalesce(salt_col, F.lit(1))
    # Null keys never match, so their rows can take any salt.
    salt = F.when(F.isnull(key), salt_source).otherwise(F.pmod(salt_source, n_salts))
    salted = rows.join(hot_keys, key, "left").withColumn(salt_col, salt)
    replicated = table.join(hot_keys, key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [key, salt_col], how).drop(salt_col)


def skew_aware_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized ``table`` to ``rows`` that may be arbitrarily skewed on ``key`` (inner, left, semi or anti).

    Uses a broadcast join if the table's measured size allows it, and a salted join otherwise. The salt is derived from
    the input partition id, so even identical rows are spread out and a retried task assigns the same salts.
    """
    if is_broadcastable(table.agg(size_in_bytes(table)).first()[0]):
        return rows.join(F.broadcast(table), key, how)
    return salted_join(rows, table, key, how, F.spark_partition_id())


def with_lookup_columns(
    docs: DataFrame,
    key: Column,
    table: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add ``columns(match)``, where ``match`` is the row of ``table`` whose first column equals ``key``, or null."""
    key_col = _unique_column_name("_key", docs)
    match_col = _unique_column_name("_match", docs)
    lookup = table.select(
        F.col(table.columns[0]).alias(key_col), F.struct("*").alias(match_col)
    )
    joined = skew_aware_join(docs.withColumn(key_col, key), lookup, key_col, "left")
    return joined.withColumns(dict(columns(F.col(match_col)))).drop(key_col, match_col)


def with_text_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a 64-bit key shared only by identical texts, and return the DataFrame and the new column's name.

    With billions of texts, :func:`text_hash` has collisions. A single scan detects them using a second, independent
    64-bit hash, which becomes the key of the colliding texts. Texts are thus distinguished by 128 bits, while
    intermediate tables and graphs store only 64.
    """
    key_col = _unique_column_name("_name", docs)
    secondary_hash = F.xxhash64(F.md5(sanitize_text()))
    hashes = docs.select(text_hash().alias("hash"), secondary_hash.alias("spare"))
    collision_flags = hashes.groupBy("hash").agg(
        (F.min("spare") < F.max("spare")).alias("is_contested")
    )
    collisions = stored(collision_flags.filter("is_contested"))
    if collisions.isEmpty():
        return docs.withColumn(key_col, text_hash()), key_col
    return (
        with_lookup_columns(
            docs,
            text_hash(),
            collisions,
            lambda match: {key_col: F.nvl2(match, secondary_hash, text_hash())},
        ),
        key_col,
    )


def without(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose ids are not in ``excluded_ids``, a materialized table of distinct ids."""
    key_col = _unique_column_name("_key", docs)
    ids = excluded_ids.select(F.col("doc_id").alias(key_col))
    return skew_aware_join(
        docs.withColumn(key_col, F.col("doc_id")), ids, key_col, "left_anti"
    ).drop(key_col)


def deduplicate_documents(docs: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Keep one row per id and text. Only rows whose id is in the materialized ``duplicate_ids`` table are shuffled.

    If duplicates differ in other columns, the row whose JSON sorts first is kept.
    """
    if duplicate_ids.isEmpty():
        return docs
    duplicates = skew_aware_join(
        docs.select("doc_id", "text", F.struct("*").alias("row")),
        duplicate_ids,
        "doc_id",
        "left_semi",
    )
    deduplicated = duplicates.groupBy("doc_id", F.md5(sanitize_text())).agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return without(docs, duplicate_ids).union(deduplicated.select("row.*"))
