"""Test that texts stay distinct under hash collisions, which are expected among billions of documents."""

import pytest
from pyspark.sql import functions as F

from citydesk.llm import tables
from citydesk.llm.batches import sanitize_text
from citydesk.llm.minhash import MinHash
from citydesk.llm.substring_dedup import drop_repeats
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose


@pytest.fixture(autouse=True)
def weak_hash(monkeypatch):
    """Force a hash collision between all texts of the same length."""
    monkeypatch.setattr(
        tables, "text_hash", lambda: F.length(sanitize_text()).cast("long")
    )


def test_keys_are_unique_per_text_and_non_colliding_hashes_are_unchanged(spark):
    texts = [*EDGE_CASE_TEXTS, "one", "two", "one", "the only text of just this length"]
    keyed_df, key_column = tables.with_text_keys(
        documents(spark, texts).withColumn("_NAME", F.lit(7))
    )
    text_keys = collect_by_doc_id(keyed_df, key_column)
    pairs = {(text or "", text_keys[doc_id]) for doc_id, text in enumerate(texts)}
    assert (
        len(pairs) == len({text for text, _ in pairs}) == len(set(text_keys.values()))
    )
    assert text_keys[len(texts) - 1] == len(texts[-1]) and set(
        collect_by_doc_id(keyed_df, "_NAME").values()
    ) == {7}


def test_hash_collision_does_not_group_documents_or_remove_wrong_spans(spark):
    first = prose(1, 90)[:500]
    other = prose(2, 90)[:500]
    docs = documents(spark, [first, first, other])
    assert collect_by_doc_id(MinHash().with_classes(docs), "class_id") == {
        0: 0,
        1: 0,
        2: 2,
    }
    assert collect_by_doc_id(drop_repeats(docs), "text") == {0: first, 1: "", 2: other}
