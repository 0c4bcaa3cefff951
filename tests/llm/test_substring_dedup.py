import json
import re
from collections import defaultdict
from itertools import accumulate, combinations_with_replacement
from random import Random

import pyarrow as pa
import pytest

from citydesk.llm import minhash, queries, substring_dedup
from citydesk.llm.batches import map_slices
from citydesk.llm.buckets import classes_within_buckets
from citydesk.llm.substring_dedup import drop_repeats, with_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    components,
    documents,
    replace_random_words,
    jaccard,
    prose,
    shingle_set,
)


def reference_runs(text, n):
    """Yield (start, end, lines) for each run of consecutive lines with at least ``n`` words.

    A run qualifies only if dropping its first or last line leaves fewer than ``n / 0.8`` words.
    """
    lines = list(re.finditer(".+", text))
    lines, sizes = zip(
        *[(line, size) for line in lines if (size := len(line[0].split()))]
    )
    for first, last in combinations_with_replacement(range(len(lines)), 2):
        n_words = sum(sizes[first : last + 1])
        if n_words >= n and n_words - max(sizes[first], sizes[last]) < n / 0.8:
            yield lines[first].start(), lines[last].end(), [
                line[0] for line in lines[first : last + 1]
            ]


def describe_run(lines):
    words = " ".join(lines).split()
    line_shingles = {
        (len(lines), index, shingle)
        for index, line in enumerate(lines)
        for shingle in shingle_set(line)
    }
    boundaries = [
        (set(enumerate(words[::step][:3])), set(lines[::step][0].split()))
        for step in (1, -1)
    ]
    return (shingle_set(" ".join(lines)), line_shingles), boundaries, len(lines)


def are_similar_runs(left, right):
    boundary_matches = (
        len(a[0] & b[0]) >= 2 or jaccard(a[1], b[1]) >= 1 / 3
        for a, b in zip(left[1], right[1])
    )
    return max(map(jaccard, left[0], right[0])) >= 0.8 and (
        left[2] == right[2] == 1 or all(boundary_matches)
    )


def expand_spans(spans):
    return {
        (doc_id, position, first_id)
        for doc_id, start, end, first_id in spans
        for position in range(start, end)
    }


def test_exact_and_near_duplicate_passages_are_kept_only_in_first_document(spark):
    paragraph = prose(1, 90) + "."
    passage = prose(2, 50) + "."
    short = prose(3, 49)
    words = paragraph.split(" ")
    reworded = " ".join([*words[:45], "changed", *words[46:]])
    unique = [prose(100 + i, 70) for i in range(12)]
    texts = {
        1: f"{unique[0]}\n{paragraph}\n{unique[1]} {passage} {unique[2]} {short}",
        2: f"{unique[3]}\n{reworded}\n{unique[4]}",
        3: f"{unique[5]} 😀 {passage.upper()} {unique[6]}",
        4: f"{unique[7]} {passage.replace(' ', chr(10))} {unique[8]}",
        5: f"{unique[9]} {short} {unique[10]}",
        6: f"{unique[11]}\n{unique[11]}",
        7: paragraph,
        **{100 + i: text for i, text in enumerate(EDGE_CASE_TEXTS)},
    }
    result = drop_repeats(
        documents(spark, [*texts.items(), (2, texts[2]), (None, paragraph)])
    ).checkpoint()
    deduped = {
        2: f"{unique[3]}\n{unique[4]}",
        3: f"{unique[5]} 😀  {unique[6]}",
        4: f"{unique[7]}  {unique[8]}",
        7: "",
    }
    assert result.count() == len(texts) + 2
    assert collect_by_doc_id(result, "text") == {
        **{doc_id: text or "" for doc_id, text in texts.items()},
        **deduped,
        None: paragraph,
    }
    removed = collect_by_doc_id(result, "removed_chars")
    assert {doc_id: n for doc_id, n in removed.items() if n} == {
        doc_id: len(texts[doc_id]) - len(deduped[doc_id]) for doc_id in deduped
    }
    repeats = collect_by_doc_id(result, "repeats")
    assert {doc_id for doc_id, spans in repeats.items() if spans} == {1, *deduped}
    assert [(repeat["kind"], repeat["first_id"]) for repeat in repeats[2]] == [
        ("paragraph", 1)
    ]
    assert repeats[2][0]["cluster"] in {repeat["cluster"] for repeat in repeats[1]}


@pytest.mark.usefixtures("nothing_is_small")
def test_paragraph_run_and_window_repeats_match_brute_force(spark):
    rng, n = Random(0), 12
    passages = [prose(seed, rng.randint(8, 70)) for seed in range(25)]
    texts = []
    for i in range(60):
        parts = [
            replace_random_words(
                rng.choice(passages), rng.randrange(999), rng.choice([0, 0, 1, 3])
            )
            for _ in range(3)
        ]
        parts += [prose(1000 + i, 20), passages[0] * (i % 3 == 0)]
        texts.append(
            "".join(part + rng.choice(" \n\n") for part in rng.sample(parts, 5))
        )
    reflowed = (
        replace_random_words(text, 5, 1).split()
        for text in passages
        if len(text.split()) >= 20
    )
    texts += texts[:5] + [
        f"{' '.join(words[:9])}\n{' '.join(words[9:])}" for words in reflowed
    ]
    repeats = collect_by_doc_id(
        with_repeats(documents(spark, texts), min_words=n), "repeats"
    )

    def get_spans(kind):
        return {
            (doc_id, r["start"], r["end"], r["first_id"])
            for doc_id in repeats
            for r in repeats[doc_id]
            if r["kind"] == kind
        }

    runs = {
        (doc_id, *span): lines
        for doc_id, text in enumerate(texts)
        for *span, lines in reference_runs(text, n)
    }
    roots = components(
        {location: describe_run(lines) for location, lines in runs.items()},
        are_similar_runs,
    )
    shared_roots = {root for location, root in roots.items() if location[0] != root[0]}
    expected = {
        (*location, root[0]) for location, root in roots.items() if root in shared_roots
    }
    paragraphs = {span for span in expected if len(runs[span[:3]]) == 1}
    assert get_spans("paragraph") == paragraphs and expected > paragraphs
    assert all(
        texts[doc_id][offset] == "\n"
        for doc_id, offset, _ in expand_spans(get_spans("run"))
        ^ expand_spans(expected - paragraphs)
    )

    occurrences = defaultdict(list)
    for doc_id, text in enumerate(texts):
        words = list(re.finditer(r"\w+", text))
        for window in zip(*[words[start:] for start in range(n)]):
            occurrences[tuple(word[0] for word in window)].append(
                (doc_id, window[0].start(), window[-1].end())
            )
    repeated = [
        (*span, spans[0][0])
        for spans in occurrences.values()
        if spans[0][0] != spans[-1][0]
        for span in spans
    ]
    assert expand_spans(get_spans("window")) == expand_spans(repeated)


def test_removes_edited_run_of_short_paragraphs_and_keeps_surrounding_lines(spark):
    # The passages and their edits are synthetic.
    def make_passage(seed, sizes, edits):
        words = [
            edits.get(index, word)
            for index, word in enumerate(prose(seed, sum(sizes)).split())
        ]
        return "\n".join(
            " ".join(words[end - size : end])
            for size, end in zip(sizes, accumulate(sizes))
        )

    copies = [
        ([20, 30, 40, 25], {30: "new", 75: "new"}),
        ([20, 20, 20], {19: "new", 39: "new", 59: "new"}),
        ([25, 25], {12: "new"}),
        ([49, 3, 8], {25: "new"}),
        ([25, 25, 30], {35: ""}),
    ]
    texts, deduped = {}, {}
    for seed, (sizes, edits) in enumerate([*copies, ([24, 24], {})]):
        header = prose(100 + seed, 3)
        footer = prose(200 + seed, 3)
        texts[seed] = (
            f"{prose(300 + seed, 3)}\n{make_passage(seed, sizes, {})}\n{prose(400 + seed, 3)}"
        )
        texts[10 + seed] = f"{header}\n{make_passage(seed, sizes, edits)}\n{footer}"
        if seed < len(copies):
            deduped[10 + seed] = f"{header}\n{footer}"
    # The first document contains only a prefix of the list, so the second keeps the remaining lines.
    lines = make_passage(20, [2] * 100, {}).split("\n")
    texts |= {20: "\n".join(lines[:30]), 21: "\n".join(lines), 22: "\n".join(lines)}
    deduped |= {21: "\n".join(lines[30:]), 22: ""}

    result = drop_repeats(documents(spark, texts.items())).checkpoint()
    assert collect_by_doc_id(result, "text") == texts | deduped
    repeats = collect_by_doc_id(result, "repeats")
    for seed in range(len(copies)):
        assert [
            (r["kind"], r["first_id"]) for r in repeats[seed] + repeats[10 + seed]
        ] == [("run", seed)] * 2


def test_removes_near_duplicates_with_different_line_wrapping(spark):
    originals = [prose(seed, 90) for seed in range(40)]
    copies = []
    for seed, words in enumerate(map(str.split, originals)):
        words[45], width = "changed", 1 + 2 * seed
        copies.append(
            "\n".join(
                " ".join(words[start : start + width]) for start in range(0, 90, width)
            )
        )
    deduped = collect_by_doc_id(
        drop_repeats(documents(spark, [*originals, *copies])), "text"
    )
    assert [deduped[seed] for seed in range(40)] == originals
    # A run ends at a word-count threshold, so a copy's lines must be long enough for one run to cover most of it.
    assert [deduped[40 + seed] for seed in range(15, 40)] == [""] * 25


def test_sketch_size_of_long_word_list_is_proportional_to_text_size(spark):
    words = prose(1, 160_000).replace(" ", "\n")
    batch = pa.record_batch({"doc_id": [1], "digest": [1], "text": [words]})
    assert substring_dedup._sketch_batch(
        batch, 50, substring_dedup.PARAGRAPH_SIMILARITY
    )[-1].nbytes < 5 * len(words)
    prefix = words[:20_000].rpartition("\n")[0]
    result = drop_repeats(
        documents(spark, [words, f"{prose(2, 9)}\n{prefix}", "a\n" * 9999])
    )
    assert collect_by_doc_id(result, "text") == {
        0: words,
        1: f"{prose(2, 9)}\n",
        2: "a\n" * 9999,
    }


def test_query_finds_similar_paragraphs_across_documents(spark, corpus):
    texts = collect_by_doc_id(queries.read_table(spark, corpus, "documents"), "text")
    lines = [
        (doc_id, line)
        for doc_id, text in texts.items()
        for line in re.finditer(".+", text)
    ]
    lines = [
        (doc_id, line)
        for doc_id, line in lines
        if len(re.findall(r"\w+", line[0])) >= 50
    ]
    paragraphs = {
        (doc_id, *line.span()): shingle_set(line[0]) for doc_id, line in lines
    }
    inverted_index = defaultdict(set)
    for location, shingles in paragraphs.items():
        for shingle in shingles:
            inverted_index[shingle].add(location)
    expected = {
        location
        for location, shingles in paragraphs.items()
        for candidate in set().union(*map(inverted_index.get, shingles))
        if candidate[0] != location[0]
        and jaccard(shingles, paragraphs[candidate]) >= 0.8
    }
    repeats = collect_by_doc_id(queries.repeated_passages(spark, corpus), "repeats")
    actual = {
        (doc_id, repeat["start"], repeat["end"])
        for doc_id in repeats
        for repeat in json.loads(repeats[doc_id])
    }
    assert len(actual & expected) >= 0.99 * len(expected) > 100


def test_duplicate_rows_are_compared_only_once(spark, monkeypatch):
    compared_counts = []

    def spy_classes_within_buckets(
        members, compare, part_size, keep, contents, find_loners
    ):
        compared_counts.append(contents.count())
        return classes_within_buckets(
            members, compare, part_size, keep, contents, find_loners
        )

    monkeypatch.setattr(minhash, "classes_within_buckets", spy_classes_within_buckets)
    paragraph = prose(1, 90)
    result = drop_repeats(
        documents(
            spark, [(1, paragraph), *[(2, replace_random_words(paragraph, 2, 1))] * 500]
        )
    )
    assert sorted(result.groupBy("doc_id", "text").count().collect()) == [
        (1, paragraph, 1),
        (2, "", 500),
    ]
    assert compared_counts == [2]


def test_empty_table_has_no_repeats(spark):
    assert drop_repeats(documents(spark, [])).collect() == []


def test_limits_arrow_batch_size_and_preserves_session_config(spark, monkeypatch):
    max_batch_bytes = []
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def measure_batches(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    def spy_map_slices(df, compute, schema):
        max_batch_bytes.append(
            df.mapInArrow(measure_batches, "n_bytes long").groupBy().max().first()[0]
            or 0
        )
        return map_slices(df, compute, schema)

    monkeypatch.setattr(substring_dedup, "map_slices", spy_map_slices)
    original_value = spark.conf.get(config_key)
    with_repeats(
        spark.range(1200, numPartitions=1).selectExpr(
            "id AS doc_id", "repeat(md5(string(id)), 320) AS text"
        )
    )
    assert 0 < max(max_batch_bytes) < 2**22
    assert spark.conf.get(config_key) == original_value


def test_span_removal_runs_only_on_affected_texts(spark, monkeypatch):
    n_chars = spark.sparkContext.accumulator(0)
    original_cut_out = substring_dedup._cut_out

    def spy_cut_out(texts, removals):
        n_chars.add(sum(map(len, texts.to_pylist())))
        return original_cut_out(texts, removals)

    monkeypatch.setattr(substring_dedup, "_cut_out", spy_cut_out)
    texts = [prose(1, 90), f"{prose(1, 90)}\nits own line", prose(2, 90), None]
    assert collect_by_doc_id(drop_repeats(documents(spark, texts)), "text") == {
        0: texts[0],
        1: "its own line",
        2: texts[2],
        3: "",
    }
    assert n_chars.value == len(texts[1])
