from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest

from citydesk.llm import windows
from citydesk.llm.batches import arrow_schema
from citydesk.llm.tables import stored
from citydesk.llm.words import Words

N_WORDS = 8


def make_segments_df(spark, texts):
    bands = windows.banded_windows(Words(texts), N_WORDS)[-1].tolist()
    ids = list(range(len(texts)))
    batch = pa.record_batch(
        {
            "digest": ids,
            "doc_id": ids,
            "last_id": ids,
            "text": texts,
            "bands": [bands] * len(ids),
        }
    )
    segments = pa.record_batch(
        windows.colliding_segments(batch, N_WORDS),
        schema=arrow_schema(windows.SEGMENTS),
    )
    return spark.createDataFrame(pa.Table.from_batches([segments]))


@pytest.mark.parametrize("windows_per_band", [0, 25, windows.WINDOWS_PER_BAND])
def test_spans_exactly_cover_repeated_windows_regardless_of_band_skew(
    spark, monkeypatch, windows_per_band
):
    monkeypatch.setattr(windows, "WINDOWS_PER_BAND", windows_per_band)
    rng, width = Random(0), 2 * N_WORDS - 1
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(50)] + [
        "a " * 90,
        "a b " * 9,
    ] * 2
    occurrences = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(0, len(text) - width + 1, 2):
            occurrences[text[start : start + width]].append((doc_id, start))
    expected = {
        (doc_id, locations[0][0], position)
        for locations in occurrences.values()
        if locations[0][0] != locations[-1][0]
        for doc_id, start in locations
        for position in range(start, start + width)
    }
    spans = windows.find_repeated_spans(
        make_segments_df(spark, texts), stored
    ).collect()
    assert (
        {
            (row.digest, row.first_id, pos)
            for row in spans
            for pos in range(row.start, row.end)
        }
        == expected
        != set()
    )


def test_ignores_windows_repeated_only_within_one_document(spark):
    assert (
        windows.find_repeated_spans(
            make_segments_df(spark, ["a " * 90, "b " * 90, ""]), stored
        ).collect()
        == []
    )
