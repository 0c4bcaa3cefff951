import pytest

import corpus_pipeline
from citydesk.llm.tables import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    prose,
)

ITEM = prose(900, 40)
FOOTER = prose(901, 400)
ORIGINAL = prose(902, 2000)
# Synthetic data: one case per stage, plus one that depends on the stages running in the correct order.
TEXTS = {
    1: f"{prose(1, 30)}. You are a stupid idiot.",
    2: ORIGINAL,
    3: replace_random_words(ORIGINAL, 3, 1),
    4: f"{prose(4, 100)} {replace_random_words(ITEM, 4, 4)} {prose(40, 100)}",
    5: None,
    **{doc_id: f"{prose(doc_id, 10)}\n{FOOTER}" for doc_id in range(10, 16)},
    20: f"{FOOTER}\nI will kill you, moron.",
}


@pytest.fixture
def folder(spark, tmp_path):
    documents(spark, TEXTS.items()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids, schema = {}, docs.schema
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_texts = collect_by_doc_id(docs, "text")
        docs = stored(stage(spark, docs, folder))
        dropped_ids[name] = set(input_texts) - set(collect_by_doc_id(docs, "text"))
        assert docs.schema == schema
    assert dropped_ids == {
        "toxicity": {1, 20},
        "line_dedup": set(),
        "simhash_near_dedup": {3},
        "decontamination": {4},
    }
    texts = collect_by_doc_id(docs, "text")
    assert [doc_id for doc_id, text in texts.items() if FOOTER in text] == [15]
    assert collect_by_doc_id(docs, "n_chars") == {
        doc_id: len(text) for doc_id, text in texts.items()
    }
    assert set(collect_by_doc_id(corpus_pipeline.run(spark, folder), "start")) == set(
        texts
    )


def test_all_stages_handle_edge_case_rows_as_documented(spark, folder):
    long_text = prose(30, 40_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (30, long_text),
        (30, long_text),
        (31, prose(31, 9), None),
        (None, prose(32, 9)),
    ]
    docs = documents(spark, rows).selectExpr("*", "bigint(NULL) AS n_chars")
    counts, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
        counts.append(docs.count())
        assert docs.columns == columns
    blank_ids = [doc_id for doc_id, text, *_ in rows if not (text or "").strip()]
    expected = {
        doc_id: text or "" for doc_id, text, *_ in rows if doc_id not in blank_ids[1:]
    }
    assert counts == [len(rows), len(rows), len(expected), len(expected)]
    assert collect_by_doc_id(docs, "text") == expected

    packed_df = stored(corpus_pipeline.pack_sequences(spark, docs, folder))
    totals = dict(packed_df.groupBy("doc_id").sum("length").collect())
    assert (
        totals == collect_by_doc_id(packed_df, "doc_tokens")
        and set(totals) == set(expected)
        and totals[blank_ids[0]] == 1
    )


def test_every_stage_accepts_an_empty_table(spark, folder):
    empty_df = stored(spark.read.parquet(f"{folder}/documents.parquet").limit(0))
    assert [
        stage(spark, empty_df, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
