"""Compare the sharded vocabulary with an in-memory word count on synthetic texts."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from citydesk.llm.tables import stored
from citydesk.llm.word_ids import (
    END,
    FIRST_WORD,
    UNKNOWN,
    Vocabulary,
    split_into_slabs,
    unpack_tokens,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose


def tokenize(text: str | None) -> list[str]:
    return [*map(bytes.decode, (text or "").encode().lower().split()), END]


def collect_word_ids(corpus) -> list[list[int]]:
    ids_by_doc = {}
    for slab in corpus.collect():
        tokens = unpack_tokens({"tokens": bytes(slab.tokens)})
        ids_by_doc |= zip(slab.doc_ids, np.split(tokens, np.cumsum(slab.lengths)))
    return [ids_by_doc[doc_id].tolist() for doc_id in sorted(ids_by_doc)]


def test_assigns_ids_by_descending_frequency_and_encodes_seen_and_unseen_texts(
    spark, store
):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 5000,
        *[f"The {prose(i % 9, 30)} the{i % 4}" for i in range(40)],
    ]
    slabs = stored(
        split_into_slabs(
            documents(spark, texts).repartition(3), F.col("doc_id") % 4 > 0
        )
    )
    vocabulary, corpus = Vocabulary.learn(slabs, store, 20, stored)
    entries = vocabulary.table.orderBy("id").collect()
    counts = Counter(
        word
        for doc_id, text in enumerate(texts)
        if doc_id % 4
        for word in tokenize(text)
    )
    assert (
        vocabulary.n_shards > 20
        and {entry.word: entry["count"] for entry in entries} == counts
    )
    expected = list(enumerate(sorted(counts.values(), reverse=True), FIRST_WORD))
    assert [(entry.id, entry["count"]) for entry in entries] == expected

    ids = {entry.word: entry.id for entry in entries}
    assert collect_word_ids(corpus) == [
        [ids.get(word, UNKNOWN) for word in tokenize(text)] for text in texts
    ]

    # Use far more words than the vocabulary was sized for, so each shard's lookups are split into several groups.
    new_texts = [
        " ".join([texts[-1], *[f"new{i}-{k}" for k in range(2000)]]) for i in range(4)
    ]
    slabs = stored(
        split_into_slabs(documents(spark, new_texts).repartition(4), F.lit(False))
    )
    corpus = Vocabulary.load(store).number(slabs, stored)
    assert collect_word_ids(corpus) == [
        [ids.get(word, UNKNOWN) for word in tokenize(text)] for text in new_texts
    ]
