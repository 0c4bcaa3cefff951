"""Build a prefix trie of conversations to find shared prefixes and measure potential prefix cache savings.

Each distinct prefix of turns is a node. Its id is the sum of a 94-bit hash of each turn's content and depth. Because
this is a running sum over the conversation, no text is shuffled and a conversation of any length can be split across
tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.llm.batches import sanitize_text
from citydesk.llm.tables import Materializer, skew_aware_join, stored, working_tables
from citydesk.llm.tree_contraction import subtree_totals
from citydesk.operators.ranking import rank_rows, running_totals

_NODE_ID_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class PrefixTrie:
    """A trie held in two materialized tables. A node's *members* are the conversations that start with its prefix.

    ``nodes`` has ``node``, ``parent``, ``depth`` and ``n_children``. ``conv_id`` is the smallest member id, ``turn``
    locates the node's text in that conversation, and ``parent_conv_id`` is the parent's smallest member id. ``n_convs``
    counts the members and ``n_ends`` those that end at the node. Two columns are subtree sums: ``n_leaves``, and
    ``saved_chars``, the number of code points saved by processing each node once for all its members.

    ``endings`` maps each ``conv_id`` to its terminal ``node``, which exact duplicates share.
    """

    nodes: DataFrame
    endings: DataFrame


def _build_prefixes(turns: DataFrame, turn_counts: DataFrame) -> DataFrame:
    """Return one row per prefix of each conversation, from the empty prefix to the full conversation."""
    role = sanitize_text("role")
    text = sanitize_text()
    hashed = turns.select(
        "conv_id",
        "turn",
        F.length(text).cast("long").alias("n_chars"),
        F.xxhash64(F.lit(0), role, text).alias("high"),
        F.xxhash64(F.lit(1), role, text).alias("low"),
    )
    max_turns = turn_counts.agg(F.max("n_turns")).first()[0] or 0
    ranked = rank_rows(hashed, ["turn", "high", "low"], ["conv_id"], max_turns)
    high, low = (F.xxhash64("position", hash_col) for hash_col in ("high", "low"))
    turn_hash = (
        high.cast("decimal(19,0)") * 2**30 + F.shiftrightunsigned(low, 34)
    ).cast("decimal(28,0)")
    prefix_sums = running_totals(
        ranked.withColumn("step", turn_hash),
        ["position"],
        ["step"],
        ["conv_id"],
        max_turns,
    )
    nonempty_prefixes = prefix_sums.select(
        "conv_id",
        "turn",
        "n_chars",
        F.col("position").alias("depth"),
        F.col("step_so_far").cast(_NODE_ID_TYPE).alias("node"),
        (F.col("step_so_far") - F.col("step")).cast(_NODE_ID_TYPE).alias("parent"),
        (F.col("position") == F.col("group_size")).alias("is_whole"),
    )
    empty_prefixes = turn_counts.selectExpr(
        "conv_id",
        "0L n_chars",
        "0L depth",
        f"cast(0 AS {_NODE_ID_TYPE}) node",
        "n_turns = 0 is_whole",
    )
    return nonempty_prefixes.unionByName(empty_prefixes, allowMissingColumns=True)


def _build_nodes(prefixes: DataFrame, keep: Materializer) -> DataFrame:
    """Aggregate prefixes into trie nodes with member counts, ``parent_conv_id`` and child counts."""
    nodes = keep(
        prefixes.groupBy("node", "parent", "depth", "n_chars").agg(
            F.min("conv_id").alias("conv_id"),
            F.min_by("turn", "conv_id").alias("turn"),
            F.count("*").alias("n_convs"),
            F.count_if("is_whole").alias("n_ends"),
        )
    )
    # A single-member parent has the same conv_id as its child, so only shared parents need to be joined.
    shared_parents = nodes.filter("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    parent_conv_id = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    return (
        skew_aware_join(nodes, shared_parents, "parent", "left")
        .withColumn("parent_conv_id", parent_conv_id)
        .join(child_counts, "node", "left")
        .fillna(0, ["n_children"])
    )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build a prefix trie from a table of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Turns are equal if their role and text match exactly, treating null as empty. They are ordered by ``turn``, nulls
    first, with ties broken by a hash of role and text. Duplicate rows count as separate turns, and rows without a
    ``conv_id`` are dropped. Ids that appear only in ``conversations`` have no turns and end at the root.
    If there are no conversations, the trie has no nodes, not even a root.
    """
    turns = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").dropna(
        subset="conv_id"
    )
    partial_counts = turns.select("conv_id", F.lit(1).alias("n_turns"))
    if conversations is not None:
        partial_counts = partial_counts.union(
            conversations.select(F.col("conv_id").cast("long"), F.lit(0)).dropna()
        )
    with working_tables(turns.sparkSession) as keep:
        turn_counts = keep(
            partial_counts.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"))
        )
        prefixes = keep(_build_prefixes(turns, turn_counts))
        nodes = keep(_build_nodes(prefixes, keep))
        metrics = {
            "n_leaves": F.col("n_children") == 0,
            "saved_chars": (F.col("n_convs") - 1) * F.col("n_chars"),
        }
        totals = subtree_totals(nodes.withColumns(metrics), list(metrics), keep)
        endings = prefixes.filter("is_whole").select("conv_id", "node")
        return PrefixTrie(
            stored(nodes.join(totals, "node").drop("n_chars")), stored(endings)
        )
