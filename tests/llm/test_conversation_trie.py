"""Test the prefix trie against a dictionary-based reference implementation. All conversations are synthetic."""

import hashlib
from collections import Counter
from random import Random

from citydesk.llm import tables
from citydesk.llm.conversation_trie import build_trie
from citydesk.llm.digests import digest_members
from citydesk.llm.queries import read_table, trie_report
from citydesk.llm.queries_sql import trie_report_sql
from citydesk.llm.tables import stored
from citydesk.llm.tree_contraction import subtree_totals
from citydesk.operators import ranking
from citydesk.operators.reshape import create_literal_table
from tests.support import assert_results_equal, rows, sql

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(ids) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_report(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix.setdefault(tuple(turns[:depth]), []).append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    report = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        n_leaves = sum(not child_counts[node] for node in subtree)
        saved_chars = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
            for node in subtree
            if node
        )
        endings_digest = digest(
            conv_id for conv_id in ids if len(conversations[conv_id]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        report.append(
            (
                ids[0],
                len(prefix),
                parent,
                len(ids),
                child_counts[prefix],
                n_leaves,
                saved_chars,
                endings_digest,
            )
        )
    return sorted(report)


def test_tree_contraction_sums_subtrees_in_logarithmic_rounds(spark):
    rng = Random(0)
    parents = [None, None, None, *range(2, 300)]
    for node in range(len(parents), 900):
        parents.append(
            rng.choice([1, node - 1, node - 1, node - 1, rng.randrange(1, node)])
        )
    values = [rng.randint(-5, 100) for _ in parents]
    depths = []
    child_counts = Counter(parents)
    for parent in parents:
        depths.append(0 if parent is None else depths[parent] + 1)
    totals = values.copy()
    for node in range(len(parents) - 1, 2, -1):
        totals[parents[node]] += totals[node]

    records = [
        (node, *row, child_counts[node])
        for node, row in enumerate(zip(parents, depths, values))
    ]
    forest = create_literal_table(
        spark,
        records,
        "node long, parent long, depth long, value long, n_children long",
    )
    rounds = []
    result = subtree_totals(
        forest, ["value"], lambda df: rounds.append(df) or stored(df)
    )
    assert rows(result) == list(enumerate(totals))
    assert len(rounds) <= 2 * max(depths).bit_length()


def test_trie_matches_reference_on_edge_cases_and_skewed_prefixes(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(ranking, "ROWS_PER_WINDOW", 4)
    monkeypatch.setattr(tables, "ROWS_PER_LANE", 4)
    rng = Random(1)
    choices = [
        ("user", "hi"),
        ("user", "Hi"),
        ("userh", "i"),
        (None, "😀é"),
        ("", "😀é"),
        ("bot", None),
        ("bot", ""),
    ]
    conversations = {
        3 * n - 40: rng.choices(choices, k=rng.randint(0, 4)) for n in range(120)
    }
    conversations |= {
        1000 + n: [("user", "w" * 30_000), ("bot", "again"), ("bot", "again")]
        for n in range(60)
    }
    conversations[2**62] = choices * 2
    records = [
        (c, index or None, *turn)
        for c, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(records)
    turns = create_literal_table(
        spark, [*records, (None, 0, "user", "lost")], TURNS_SCHEMA
    ).selectExpr("*", "1 node", "2 position")

    ids = create_literal_table(
        spark, [(conv_id,) for conv_id in [*conversations, None]], "conv_id long"
    )
    cleaned = {
        c: [(role or "", text or "") for role, text in turns]
        for c, turns in conversations.items()
    }
    assert rows(trie_report(turns, ids)) == reference_report(cleaned)


def test_tied_and_duplicate_turns_are_ordered_deterministically(spark):
    texts = {1: ["a", "b", "b"], 2: ["b", "b", "a"], 3: ["b", "a", "b"]}
    trie = build_trie(
        create_literal_table(
            spark,
            [(c, 7, "user", text) for c in texts for text in texts[c]],
            TURNS_SCHEMA,
        )
    )
    expected = [(0, None, 3, 0, 6), (1, 7, 3, 0, 6), (2, 7, 3, 0, 4), (3, 7, 3, 3, 2)]
    assert (
        rows(trie.nodes.select("depth", "turn", "n_convs", "n_ends", "saved_chars"))
        == expected
    )
    assert trie.endings.select("node").distinct().count() == 1


def test_empty_input_produces_no_nodes(spark):
    assert rows(trie_report(create_literal_table(spark, [], TURNS_SCHEMA))) == []


def test_trie_report_matches_reference_sql(spark, corpus):
    query = trie_report_sql(
        "conversations", "(SELECT DISTINCT conv_id FROM conversations)"
    )
    assert_results_equal(
        trie_report(read_table(spark, corpus, "conversations")), sql(corpus, query)
    )


def test_chunked_digest_matches_digest_of_full_group(spark):
    groups = {1: range(-5, 200), 2: range(0, 700, 100), 3: range(8)}
    members = create_literal_table(
        spark,
        [(key, n) for key, ids in groups.items() for n in reversed(ids)],
        "key long, id long",
    )
    expected = [(key, digest(ids)) for key, ids in groups.items()]
    assert rows(digest_members(members, "key", "id", ids_per_piece=7)) == expected
