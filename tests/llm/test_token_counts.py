import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citydesk.llm import fragments, queries
from citydesk.llm.fragments import tokenizer_path
from citydesk.llm.token_counts import TokenCounter, count_merges, with_token_counts
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose
from tests.support import physical_plan

TEXT_FRAGMENTS = [
    *" \n\t\r.,'s1Aa!é́ \u0085 \x1cΣİ",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(TEXT_FRAGMENTS), st.text(max_size=3)), max_size=25
).map("".join)


@cache
def both(name):
    return TokenCounter(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaab"), {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges([], {}) == 0


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
@settings(deadline=None, max_examples=300)
def test_counts_and_fragment_ids_match_reference_tokenizer(name, texts):
    counter, tokenizer = both(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert counter.count(pa.array(texts)).tolist() == list(map(len, expected))
    parts = fragments.split(pa.array(texts))[0].to_pylist()
    assert [
        i
        for part in parts
        for i in tokenizer.encode(part, add_special_tokens=False).ids
    ] == sum(expected, [])


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(fragments, "_REMEMBERED_BYTES", 700)
    fragment_cache = fragments.FragmentCache(lambda missing: missing, pa.string())
    for text in [prose(seed % 3, 30) for seed in range(9)]:
        assert "".join(fragment_cache.look_up(pa.array([text]))[0].to_pylist()) == text


def test_counts_edge_case_and_very_long_texts_without_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 2000) * 400]
    counts_df = with_token_counts(
        documents(spark, texts), tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    tokenizer = both(queries.COUNTING_TOKENIZER)[1]
    assert collect_by_doc_id(counts_df, "n_tokens") == {
        doc_id: len(tokenizer.encode(text or "")) for doc_id, text in enumerate(texts)
    }
    assert "Exchange" not in physical_plan(counts_df)
    assert (
        with_token_counts(
            documents(spark, []), tokenizer_path(queries.COUNTING_TOKENIZER)
        ).collect()
        == []
    )


def test_duplicate_rows_are_counted_separately(spark):
    counts_df = with_token_counts(
        documents(spark, [(1, "a b c")] * 3), tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    assert counts_df.select("doc_id", "n_tokens").collect() == [(1, 3)] * 3


def test_query_counts_tokens_for_every_document(spark, corpus):
    texts = collect_by_doc_id(queries.read_table(spark, corpus, "documents"), "text")
    counts = map(
        len, both(queries.COUNTING_TOKENIZER)[1].encode_batch_fast(list(texts.values()))
    )
    expected = {
        (doc_id, len(text.encode()), n, n > 2048)
        for (doc_id, text), n in zip(texts.items(), counts)
    }
    assert set(map(tuple, queries.token_counts(spark, corpus).collect())) == expected


def test_rejects_tokenizer_incompatible_with_fragment_splitting(tmp_path):
    config = json.loads(Path(tokenizer_path(queries.PACKING_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="white space"):
        TokenCounter(str(tmp_path / "spaced.json"))
