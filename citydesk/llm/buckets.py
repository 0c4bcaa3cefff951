"""Cluster similar items within candidate buckets, without materializing all pairs or capping bucket size.

Tasks compare the members of a bucket and emit only a spanning forest of the links they find. An oversized bucket is
first compared in partitions, which is enough to connect a large group of near-duplicates. Only members left outside the
bucket's largest cluster are then compared with all the others, one pair of partitions per task, so no link is missed.

Pages that share a template can fill a bucket without being similar. Nodes proven to be *isolated* (pairwise dissimilar)
are not compared with each other, so the work on such a bucket grows only linearly with its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.llm.batches import rebatch_by_group
from citydesk.llm.components import LINKS_SCHEMA, connected_components, spanning_links
from citydesk.llm.tables import Materializer, skew_aware_join, salted_join
from citydesk.operators.lookup import look_up

# Takes rows and their group offsets, and yields the node pairs that are similar within a group.
Compare = Callable[[pa.Table, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]]
# Takes a materialized table of nodes and roots, and returns a subset in which nodes with different roots are dissimilar.
FindIsolatedNodes = Callable[[DataFrame], DataFrame]

# Up to this many partitions, comparing them all is cheaper than finding isolated nodes. The clusters are the same.
_FEW_PARTS = 2


def _find_links(
    cells: DataFrame, compare: Compare, payloads: DataFrame | None
) -> DataFrame:
    def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in rebatch_by_group(batches, "bucket", "cell"):
            links = [
                spanning_links(left, right)
                for left, right in compare(rows, offsets)
                if len(left)
            ]
            if links:
                yield pa.record_batch(
                    [np.concatenate(endpoints) for endpoints in zip(*links)],
                    ["node", "root"],
                )

    if payloads is not None:
        # Salt the join to avoid skew: an oversized bucket's bridge node appears in every one of its cells.
        cells = salted_join(
            cells, payloads, "node", "inner", F.xxhash64("bucket", "cell")
        )
    return (
        cells.repartition("bucket", "cell")
        .sortWithinPartitions("bucket", "cell")
        .mapInArrow(compare_cells, LINKS_SCHEMA)
    )


def _hash_partition_id(n_parts: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), n_parts)


def _partition_isolated_nodes(
    members: DataFrame,
    part_size: int,
    find_loners: FindIsolatedNodes,
    keep: Materializer,
) -> DataFrame:
    """Flag isolated nodes as ``is_loner``, give them ``n_lone`` partitions and recompute ``n_loose`` without them."""
    is_large = F.col("n_loose") > _FEW_PARTS
    members = keep(members.drop("is_loner", "n_lone"))
    isolated_nodes = keep(
        find_loners(keep(members.filter(is_large).select("node", "root").distinct()))
    )
    flagged = skew_aware_join(
        members, isolated_nodes.withColumn("is_loner", F.lit(True)), "node", "left"
    )
    flagged = keep(
        flagged.withColumn("is_loner", is_large & F.isnotnull("is_loner")).drop(
            "n_loose"
        )
    )
    part_counts = (
        flagged.filter("root != core")
        .groupBy("bucket")
        .agg(
            F.expr(f"ceil(sum(if(is_loner, 0, weight)) / {part_size}) AS n_loose"),
            F.expr(f"ceil(sum(if(is_loner, weight, 0)) / {part_size}) AS n_lone"),
        )
    )
    return skew_aware_join(flagged, keep(part_counts), "bucket")


def _remaining_cells(
    crowd: DataFrame,
    part_size: int,
    find_loners: FindIsolatedNodes | None,
    keep: Materializer,
) -> DataFrame | None:
    """Assign members to cells (partition pairs) for the second pass, or return None if each bucket is one cluster.

    Every pair of members in a bucket shares a cell, unless both are isolated or both are in the largest (core) cluster.
    """
    cluster_weights = crowd.groupBy("bucket", "root").agg(
        F.sum("weight").alias("weight")
    )
    part_counts = cluster_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "root"))["root"].alias("core"),
        F.ceil(F.max("weight") / part_size).alias("n_core"),
        F.ceil((F.sum("weight") - F.max("weight")) / part_size).alias("n_loose"),
    )
    unresolved_buckets = keep(part_counts.filter("n_loose > 0"))
    if unresolved_buckets.isEmpty():
        return None
    members = skew_aware_join(crowd, unresolved_buckets, "bucket").withColumns(
        {"is_loner": F.lit(False), "n_lone": F.lit(0)}
    )
    if (
        find_loners
        and not unresolved_buckets.filter(F.col("n_loose") > _FEW_PARTS).isEmpty()
    ):
        members = _partition_isolated_nodes(members, part_size, find_loners, keep)

    # Partitions are numbered in order: residual members (neither isolated nor core), isolated nodes, then the core.
    n_residual, n_isolated, n_core = map(F.col, ("n_loose", "n_lone", "n_core"))
    in_core = F.col("root") == F.col("core")
    is_isolated = F.col("is_loner")
    step = F.col("step")
    part_offset = (
        F.when(in_core, n_residual + n_isolated)
        .when(is_isolated, n_residual)
        .otherwise(0)
    )
    n_group_parts = (
        F.when(in_core, n_core).when(is_isolated, n_isolated).otherwise(n_residual)
    )
    n_skipped = F.when(in_core | is_isolated, n_group_parts).otherwise(0)
    steps = F.explode(
        F.sequence(F.lit(0), n_residual + n_isolated + n_core - n_skipped - 1)
    )
    paired = members.withColumn("step", steps).withColumns(
        {
            "part": part_offset + _hash_partition_id(n_group_parts),
            "partner": F.when(step < part_offset, step).otherwise(step + n_skipped),
        }
    )
    cell_id = F.shiftleft(F.least("part", "partner"), 32) + F.greatest(
        "part", "partner"
    )
    return paired.select("bucket", "node", cell_id.alias("cell"))


def classes_within_buckets(
    members: DataFrame,
    compare: Compare,
    part_size: int,
    keep: Materializer,
    payloads: DataFrame | None = None,
    find_loners: FindIsolatedNodes | None = None,
) -> DataFrame:
    """Return the connected components of all links that ``compare`` finds within buckets, as ``node`` and ``root``.

    ``members`` has one row per ``bucket`` and ``node``, with the node's ``weight``. ``compare`` receives groups with a
    total weight of at most about twice ``part_size``, joined with the columns of ``payloads`` on ``node``.
    """
    part_counts = members.groupBy("bucket").agg(
        F.ceil(F.sum("weight") / part_size).alias("n_parts"),
        F.min("node").alias("bridge"),
    )
    oversized_buckets = keep(part_counts.filter("n_parts > 1"))

    # Replicate one bridge node to every partition of an oversized bucket so that clusters can merge across partitions.
    n_parts = F.coalesce("n_parts", F.lit(1))
    bridge_parts = F.when(
        F.col("node") == F.col("bridge"), F.sequence(F.lit(0), n_parts - 1)
    )
    cells = skew_aware_join(members, oversized_buckets, "bucket", "left").select(
        "bucket",
        "node",
        F.explode(bridge_parts.otherwise(F.array(_hash_partition_id(n_parts)))).alias(
            "cell"
        ),
    )
    clusters = connected_components(_find_links(cells, compare, payloads), keep)
    if oversized_buckets.isEmpty():
        return clusters

    oversized_members = look_up(
        skew_aware_join(members, oversized_buckets, "bucket", "left_semi"),
        clusters,
        "node",
    )
    remaining_cells = _remaining_cells(
        oversized_members.withColumn("root", F.coalesce("root", "node")),
        part_size,
        find_loners,
        keep,
    )
    if remaining_cells is None:
        return clusters
    return connected_components(
        clusters.union(_find_links(remaining_cells, compare, payloads)), keep
    )


def get_class_representatives(
    nodes: DataFrame, clusters: DataFrame, keep: Materializer
) -> DataFrame:
    """Return each ``node`` with its cluster's ``root`` and ``first_id``, for clusters that span multiple documents.

    ``nodes`` is the materialized output of :func:`holders`.
    """
    clustered = look_up(nodes, clusters, "node").withColumn(
        "root", F.coalesce("root", "node")
    )
    id_ranges = clustered.groupBy("root").agg(
        F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")
    )
    multi_doc_clusters = keep(id_ranges.filter("first_id < last_id").drop("last_id"))
    return skew_aware_join(
        clustered.select("node", "root"), multi_doc_clusters, "root"
    ).select("node", "root", "first_id")


def holders(rows: DataFrame, node: Column) -> DataFrame:
    """Return the minimum (``first_id``) and maximum (``last_id``) document id for each ``node``."""
    return rows.groupBy(node.alias("node")).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )


def class_id(match: Column) -> Column:
    """Return a document's cluster id, or null if it has no ``doc_id``.

    ``match`` is its node's row from :func:`get_class_representatives`. If that is null, the document's own id is used.
    """
    return F.when(F.col("doc_id").isNotNull(), F.coalesce(match["first_id"], "doc_id"))
