"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.llm.batches import ship_library
from citydesk.llm.tables import Materializer, skew_aware_join

LINKS_SCHEMA = "node long, root long"
LINKS_PER_TASK = 1_000_000


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal set of links as (nodes, roots), joining each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        links = pa.Table.from_batches(partition_batches)
        yield pa.record_batch(
            list(
                spanning_links(*[endpoints.to_numpy() for endpoints in links.columns])
            ),
            links.column_names,
        )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = links.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, has_root, is_root)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("has_root") + F.max("is_root")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()


def _hook_to_min_root(links: DataFrame, keep: Materializer) -> DataFrame:
    """Hook both endpoints of every link to the smallest root of either, halving path lengths."""
    min_roots = keep(links.groupBy("node").agg(F.min("root").alias("best")))
    # The join key can be skewed: all links of a giant component may have the same root.
    joined = skew_aware_join(
        links, min_roots.toDF("root", "further"), "root", "left"
    ).join(min_roots.hint("merge"), "node")
    endpoint_roots = F.col("best"), F.coalesce("further", "root")
    relinked = joined.select(
        F.explode(F.array("node", F.greatest(*endpoint_roots))).alias("node"),
        F.least(*endpoint_roots).alias("root"),
    )
    return relinked.filter("node != root").distinct()


def connected_components(
    links: DataFrame, keep: Materializer, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` in ``links`` with its ``root``, the smallest node in its connected component.

    Each iteration repartitions the links round-robin and contracts every partition to star graphs. Joins then merge the
    stars across partitions. The number of iterations is logarithmic in the length of the longest path.
    """
    ship_library(links.sparkSession)
    while True:
        links = keep(links)
        n_partitions = math.ceil(links.count() / links_per_task)
        if n_partitions:
            links = keep(
                links.repartition(n_partitions).mapInArrow(
                    _contract_links, LINKS_SCHEMA
                )
            )
        if n_partitions <= 1 or _has_converged(links):
            return links
        links = _hook_to_min_root(links, keep)
