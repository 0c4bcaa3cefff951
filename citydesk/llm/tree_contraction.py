"""Compute the sums over every subtree of a forest using parallel tree contraction (Miller and Reif 1985).

Propagating sums up one level at a time would take one join per level. Instead, each round *rakes* all leaves into
their parents and then *compresses* single-child chains by splicing out every other node, so the number of rounds is
logarithmic in the depth. The rounds are then undone in reverse to recover the removed nodes.

An active node tracks two sums per value column. ``own`` is its own value plus everything raked into it. ``edge`` covers
the nodes spliced out between it and its current parent, so it counts towards the parent's total but not the node's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.llm.tables import Materializer


def _is_leaf() -> Column:
    return F.col("n_children") == 0


def _rake_leaves(active: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Merge leaves into their parents. Map-side aggregation allows a parent to have any number of children."""
    child_stats = (
        active.filter("parent IS NOT NULL")
        .groupBy(F.col("parent").alias("node"))
        .agg(
            F.count_if(~_is_leaf()).alias("n_left"),
            F.max(F.when(~_is_leaf(), F.col("node"))).alias("child"),
            F.max(F.when(~_is_leaf(), F.col("rank"))).alias("child_rank"),
            *[
                F.expr(
                    f"sum(if(n_children = 0, own_{name} + edge_{name}, 0)) AS raked_{name}"
                )
                for name in value_cols
            ],
        )
    )
    updated_sums = {
        f"own_{name}": F.col(f"own_{name}") + F.col(f"raked_{name}")
        for name in value_cols
    }
    return (
        active.filter(~_is_leaf())
        .join(child_stats, "node")
        .withColumns({"n_children": F.col("n_left"), **updated_sums})
    )


def _compress_chains(raked: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Splice out single-child nodes that rank below both neighbours, which guarantees that no two are adjacent.

    The child replaces the removed node, recording its id in ``spliced`` and the difference between their subtree
    totals in ``more``.
    """
    is_local_min = F.col("rank") < F.least("child_rank", "parent_rank")
    should_splice = (
        (F.col("n_children") == 1) & F.col("parent").isNotNull() & is_local_min
    )
    state_cols = [
        "node",
        "parent",
        "parent_rank",
        *[f"{prefix}_{name}" for name in value_cols for prefix in ("own", "edge")],
    ]
    spliced = raked.filter(should_splice).select(
        F.col("child").alias("node"), F.struct(*state_cols).alias("gone")
    )
    return (
        raked.filter(~should_splice)
        .join(spliced, "node", "left")
        .selectExpr(
            "node",
            "rank",
            "n_children",
            "coalesce(gone.parent, parent) AS parent",
            "coalesce(gone.parent_rank, parent_rank) AS parent_rank",
            "gone.node AS spliced",
            *[f"own_{name}" for name in value_cols],
            *[f"gone.own_{name} + edge_{name} AS more_{name}" for name in value_cols],
            *[
                f"edge_{name} + coalesce(gone.own_{name} + gone.edge_{name}, 0) AS edge_{name}"
                for name in value_cols
            ],
        )
    )


def _leaf_totals(active: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    return active.filter(_is_leaf()).selectExpr(
        "node", *[f"own_{name} AS {name}" for name in value_cols]
    )


def _restore_spliced_nodes(
    totals: DataFrame, active: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Add the nodes spliced out in the round that produced ``active``, given the ``totals`` of all remaining nodes."""
    splices = active.filter("spliced IS NOT NULL").select(
        "node", "spliced", *[f"more_{name}" for name in value_cols]
    )
    parent_row = F.struct(
        F.col("spliced").alias("node"),
        *[F.expr(f"{name} + more_{name} AS {name}") for name in value_cols],
    )
    node_and_parent = F.inline(F.array(F.struct("node", *value_cols), parent_row))
    return (
        totals.join(splices, "node", "left")
        .select(node_and_parent)
        .filter("node IS NOT NULL")
    )


def subtree_totals(
    forest: DataFrame, value_cols: Sequence[str], keep: Materializer
) -> DataFrame:
    """Return every ``node`` with each integer column in ``value_cols`` summed over the node and its descendants.

    ``forest`` is a materialized table of ``node``, ``parent`` (null for a root), ``depth``, ``n_children`` and the
    value columns.
    """

    def compute_rank(depth: Column) -> Column:
        # Rank by the lowest set bit: odd depths are spliced out first, then odd multiples of two, and so on.
        return F.when(depth > 0, depth.bitwiseAND(-depth)).otherwise(2**62)

    active = forest.select(
        "node",
        "parent",
        "n_children",
        compute_rank(F.col("depth")).alias("rank"),
        compute_rank(F.col("depth") - 1).alias("parent_rank"),
        *[F.col(name).cast("long").alias(f"own_{name}") for name in value_cols],
        *[F.lit(0).cast("long").alias(f"edge_{name}") for name in value_cols],
    )
    rounds, n_internal_nodes = [(active, 0)], None
    while n_internal_nodes != 0:
        active = keep(_compress_chains(_rake_leaves(active, value_cols), value_cols))
        n_internal_nodes, n_spliced = active.agg(
            F.count_if(~_is_leaf()), F.count("spliced")
        ).first()
        rounds.append((active, n_spliced))

    totals = _leaf_totals(active, value_cols).limit(0)
    for active, n_spliced in reversed(rounds):
        totals = totals.union(_leaf_totals(active, value_cols))
        if n_spliced:
            totals = _restore_spliced_nodes(totals, active, value_cols)
    return totals
