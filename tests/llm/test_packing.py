import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citydesk.llm import packing, queries
from citydesk.llm.fragments import tokenizer_path
from citydesk.llm.packing import assemble_sequences, pack_into_pieces
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_results_equal, clear_executor_storage

SOURCES = ["web"] * 5 + ["books", "books", "code", None]
ROWS = [(i, prose(i, 5 + 7 * i % 200), SOURCES[i % 9]) for i in range(150)]
ROWS += [
    (200 + i, text, "web")
    for i, text in enumerate([*EDGE_CASE_TEXTS, "a <|endoftext|> b"])
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.PACKING_TOKENIZER)


def count_tokens_by_source(pieces):
    mixtures = defaultdict(Counter)
    for piece in pieces:
        mixtures[piece["sequence_id"]][piece["source"]] += piece["length"]
    return [mixtures[sequence_id] for sequence_id in range(len(mixtures))]


def test_packs_each_token_once_into_full_sequences_with_proportional_source_mix(
    spark, path
):
    packed_df = queries.pack_documents(documents(spark, ROWS))
    pieces = packed_df.collect()
    tokenizer = Tokenizer.from_file(path)
    expected_ids = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for doc_id, text, _ in ROWS
    }

    actual_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert (piece["start"], piece["doc_tokens"]) == (
            len(actual_ids[piece["doc_id"]]),
            len(expected_ids[piece["doc_id"]]),
        )
        assert (piece["ids_crc32"], 4 * piece["length"]) == (
            zlib.crc32(piece["ids"]),
            len(piece["ids"]),
        )
        actual_ids[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert actual_ids == expected_ids

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == len(sequences[piece["sequence_id"]])
            and piece["length"] > 0
        )
        sequences[piece["sequence_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert {
        len(sequences[sequence_id]) for sequence_id in range(len(sequences) - 1)
    } == {1024}
    assembled = {
        row["sequence_id"]: row["input_ids"]
        for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: tokens + [0] * (1024 - len(tokens))
        for sequence_id, tokens in sequences.items()
    }

    mixtures = count_tokens_by_source(pieces)
    totals = sum(mixtures, Counter())
    for mixture in mixtures[:-1]:
        assert all(
            abs(mixture[source] - 1024 * n / totals.total()) <= 2
            for source, n in totals.items()
        )


def test_source_mix_stays_proportional_with_hundreds_of_sources(spark, path):
    sources = [None, "", *(f"site{i}" for i in range(198))]
    rows = [(i, prose(i, 30), sources[i % 200]) for i in range(400)]
    rows += [(400 + i, "x", f"tiny{i}") for i in range(100)]
    pieces = (
        pack_into_pieces(documents(spark, rows), path)
        .orderBy("sequence_id", "offset")
        .collect()
    )

    tokenizer, actual_ids, position = Tokenizer.from_file(path), defaultdict(list), 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 1024)
        assert piece["start"] == len(actual_ids[piece["doc_id"]])
        actual_ids[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
        position += piece["length"]
    assert actual_ids == {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [0]
        for doc_id, text, _ in rows
    }

    mixtures = count_tokens_by_source(pieces)
    totals = sum(mixtures, Counter())
    assert (
        max(
            abs(mix[source] - 1024 * n / position)
            for mix in mixtures[:-1]
            for source, n in totals.items()
        )
        <= 2
    )


def test_custom_weights_apply_until_source_is_exhausted(spark, path):
    pieces = pack_into_pieces(
        documents(spark, ROWS), path, 100, weights={"web": 1, "code": 2.5, None: 1.5}
    ).collect()
    mixtures = count_tokens_by_source(pieces)
    assert {
        (mix["web"], mix["code"], mix["books"] + mix[None]) for mix in mixtures[:20]
    } == {(20, 50, 30)}
    assert mixtures[-2] == {"web": 100}
    with pytest.raises(ValueError, match="no weight"):
        pack_into_pieces(documents(spark, ROWS[:9]), path, weights={"web": 1})


def test_packing_is_deterministic_across_partitioning_and_executor_loss(
    spark, path, request
):
    rows = [*ROWS[:40], ROWS[3], (None, "no id", "web")]
    expected = pack_into_pieces(
        documents(spark, rows, partitions=1), path, 64
    ).toArrow()
    request.getfixturevalue("nothing_is_small")
    result = pack_into_pieces(documents(spark, rows[::-1], partitions=7), path, 64)
    assert result.where("start = 0").count() == len(rows)
    clear_executor_storage(spark)
    assert_results_equal(result, expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_duplicate_rows_are_spread_across_tasks_regardless_of_partitioning(
    spark, path, monkeypatch
):
    monkeypatch.setattr(packing, "_TOKENS_PER_BLOCK", 1000)
    rows = [
        row
        for unique_row in ROWS[:60]
        for row in (unique_row, (None, prose(999, 20), "web"))
    ]
    repartitioned_df = documents(spark, rows).repartition(12)
    pieces = (
        pack_into_pieces(repartitioned_df, path, 64)
        .withColumn("task", F.spark_partition_id())
        .checkpoint()
    )
    pieces_pdf = pieces.orderBy("sequence_id", "offset").toPandas()
    assert (64 * pieces_pdf.sequence_id + pieces_pdf.offset).equals(
        pieces_pdf.length.cumsum() - pieces_pdf.length
    )
    duplicate_row_tasks = pieces_pdf.task[
        pieces_pdf.doc_id.isna() & (pieces_pdf.start == 0)
    ]
    assert len(duplicate_row_tasks) == 60 and duplicate_row_tasks.nunique() > 2
    assert_results_equal(
        pieces.drop("task"),
        pack_into_pieces(documents(spark, rows, partitions=1), path, 64),
    )


def test_empty_input_returns_no_pieces_and_power_of_two_length_is_not_padded(
    spark, path
):
    assert pack_into_pieces(documents(spark, []), path).collect() == []
    assert assemble_sequences(
        pack_into_pieces(documents(spark, [None, ""]), path)
    ).first()["input_ids"] == [0, 0]
