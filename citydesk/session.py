"""Spark session setup and job utilities: shared scratch storage, checkpointing and concurrent actions."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"
SCHEDULER_POOL = "spark.scheduler.pool"
HUGE_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Model training runs many short jobs, so use few tasks for small tables. For large ones, size tasks to fit in memory.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 1_000_000
USUAL_TASKS = 64

_checkpoint_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. All functions also work with externally created sessions."""
    conf = (
        SparkConf()
        .setAppName("citydesk")
        .setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder inside the shared one that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            path = spark.conf.get(CHECKPOINT_DIR, None)
            if path is None:
                if sc.master.partition("[")[0] != "local":
                    raise RuntimeError(
                        f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
                    )
                path = tempfile.mkdtemp(prefix="citydesk-")
                atexit.register(shutil.rmtree, path, ignore_errors=True)
            sc.setCheckpointDir(path)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it is computed only once and survives executor loss."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_columns(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but uses Parquet for large tables that are read often or benefit from column pruning.

    Parquet is much cheaper to read than a checkpoint, but does not preserve partitioning or row order.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def observed(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Return ``df`` with ``metrics`` attached, and the ``Observation`` that holds their values after an action runs.

    The returned DataFrame uses a separate session with the same configuration. In Spark 4.1, using an observation makes
    a session unserializable, along with any MLlib classifiers fitted in it.
    """
    spark = df.sparkSession
    view_name = f"observed_{uuid.uuid4().hex}"
    observation = Observation()
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    # Wide rows generate methods too large to JIT-compile. Those stages run faster without whole-stage codegen.
    isolated_session.conf.set(
        HUGE_METHOD_LIMIT, spark.conf.get(HUGE_METHOD_LIMIT, "8000")
    )
    df.createGlobalTempView(view_name)
    try:
        isolated_df = isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
    return (
        isolated_df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        observation,
    )


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Run the block's jobs in a fair scheduler pool, including those started by :func:`run_in_parallel`.

    Pools share cores equally, so short jobs in one pool do not queue behind long jobs in another. Has no effect unless
    ``spark.scheduler.mode`` is ``FAIR``.
    """
    sc = spark.sparkContext
    previous_pool = sc.getLocalProperty(SCHEDULER_POOL)
    sc.setLocalProperty(SCHEDULER_POOL, name)
    try:
        yield
    finally:
        sc.setLocalProperty(SCHEDULER_POOL, previous_pool)


def count_read_tasks(df: DataFrame) -> int:
    """Return the number of tasks used to scan a stored or materialized table."""
    return max(1, df.rdd.getNumPartitions())


def spread(df: DataFrame) -> DataFrame:
    """Ensure a stored table has at least one partition per core, for work that is expensive relative to scan size."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if count_read_tasks(df) < n_cores else df


def estimate_task_count(n_rows: int) -> int:
    """Return a suitable task count for ``n_rows``, independent of cluster size."""
    return max(
        1,
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
        min(USUAL_TASKS, math.ceil(n_rows / MIN_ROWS_PER_TASK)),
    )


def fixed_layout(df: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Partition and sort ``df`` deterministically, based only on its row count and unique key.

    MLlib estimators sample by partition and row position, so seeded training needs this to reproduce across clusters.
    """
    n_partitions = estimate_task_count(n_rows)
    return df.repartitionById(
        n_partitions, F.pmod(F.hash(*key), F.lit(n_partitions))
    ).sortWithinPartitions(*key)
