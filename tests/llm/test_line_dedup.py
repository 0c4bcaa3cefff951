from collections import defaultdict
from random import Random

import pytest

from citydesk.llm import queries, queries_sql
from citydesk.llm.line_dedup import drop_frequent_lines
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose
from tests.support import assert_results_equal, physical_plan, sql


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else []:
            ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line, doc_id):
        return (
            doc_id is None
            or len(normalize(line)) < 40
            or len(ids_by_line[normalize(line)]) < 5
            or doc_id == max(ids_by_line[normalize(line)])
        )

    split_docs = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    deduped_docs = [
        (doc_id, len(lines), [line for line in lines if should_keep(line, doc_id)])
        for doc_id, lines in split_docs
    ]
    return sorted(
        (
            (doc_id, "\n".join(lines), n, n - len(lines))
            for doc_id, n, lines in deduped_docs
        ),
        key=str,
    )


def assert_matches_reference(spark):
    rng = Random(0)
    line_pool = [prose(seed, 12) for seed in range(60)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "x" * 39,
        "",
    ]
    formatters = [str, str, str.upper, " {}\r".format, "\t{}\x0b".format, " {}".format]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(line_pool, k=6))
        for _ in range(70)
    ]
    rows = [
        (i - 20, f"{text}\n{line_pool[0]}" * (1 + i % 2))
        for i, text in enumerate(texts)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, start=100),
        *[(-50, prose(77, 12))] * 6,
        (-49, prose(77, 12)),
        (None, line_pool[0]),
    ]
    result = drop_frequent_lines(documents(spark, rows), lines_per_shard=20)
    assert collect_by_doc_id(result, "text")
    actual = sorted(
        map(tuple, result.select("doc_id", "text", "n_lines", "n_dropped").collect()),
        key=str,
    )
    assert actual == reference_line_dedup(rows)
    assert sum(row[-1] for row in actual) > 200
    return result


def test_broadcast_index_lookup_avoids_shuffle(spark):
    assert "Exchange" not in physical_plan(assert_matches_reference(spark))


@pytest.mark.usefixtures("nothing_is_small")
def test_matches_reference_when_index_is_too_large_to_broadcast(spark):
    assert_matches_reference(spark)


def test_query_matches_reference_sql(spark, corpus):
    assert_results_equal(
        queries.deduplicated_lines(spark, corpus),
        sql(corpus, queries_sql.DEDUPLICATED_LINES),
    )


@pytest.mark.parametrize("texts", [[], ["short", prose(1, 20)]])
def test_input_without_duplicate_lines_is_unchanged(spark, texts):
    assert collect_by_doc_id(
        drop_frequent_lines(documents(spark, texts)), "text"
    ) == dict(enumerate(texts))
