"""Test main-text extraction from HTML. The pages defined here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citydesk.llm import queries
from citydesk.llm.crf import Chain, ChainModel, fit_chains, pair_marginals
from citydesk.llm.extraction import (
    fit_extractor,
    build_weakly_labelled_pages,
    with_main_text,
)
from citydesk.llm.html_blocks import describe, parse_page
from citydesk.llm.layouts import generate_synthetic_page
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose

HEADLINE = "Harbour bridge reopens after repairs"
A, B, C = STORY = [
    "The bridge over the old harbour reopened on Monday after eleven months of work on its cables and deck.",
    "Engineers replaced every bearing, and the city says that the crossing should now last another fifty years.",
    "Buses return next week.",
]
READER_COMMENT = (
    "I have crossed that bridge every day for years, and I never thought that it needed so much work at all. "
    * 3
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
PAGES = {
    "semantic": f"""<title>{HEADLINE} - Gazette</title><header><h1><a href="/">Gazette</a></h1>
        <nav>{MENU}</nav></header>
        <div role="dialog"><p>This site stores small files on your device so that it can work properly.</p></div>
        <main><article><header><h1>{HEADLINE}</h1></header><p>{A}<aside><p>{READER_COMMENT}</p></aside><p>{B}<p>{C}
        <section id="comments"><h2>Three remarks</h2><article><p>{READER_COMMENT}</p></article></section></article></main>
        <footer><p>The Gazette is published every day by a company that nobody has heard of.</p></footer>""",
    "named": f"""<body class="single has-sidebar"><div id="topNav">{MENU}</div><div class="wrap with-sidebar">
        <div class="post"><h1>{HEADLINE}</h1><div class="post-body"><p>{A}</p><div class="ad-slot">Buy two pairs of
        shoes and get the third one for nothing, only this week.</div><p>{B}</p><p>{C}</p></div></div>
        <div class="commentList"><div class="c"><p>{READER_COMMENT}</p></div><div class="c"><p>{READER_COMMENT}</p></div></div>
        <div class="sidebar"><p>{READER_COMMENT}</p></div></div><form><label>Your address</label><input></form>""",
    "opaque": f"""<div class="q1">{MENU}</div><div class="q2"><div class="q3"><h1>{HEADLINE}</h1><p>{A}</p><p>{B}</p>
        <p>{C}</p></div><div class="q4"><div class="q5"><a href="/u">Ann</a><p>{READER_COMMENT}</p></div><div class="q5">
        <a href="/u">Bo</a><p>{READER_COMMENT}</p></div></div></div><div class="q6">&copy; Gazette</div>""",
    "table": f"""<table><tr><td>{MENU}<td><h1>{HEADLINE}</h1><font>{A}<br><br>{B}<br><br>{C}</font></table>
        <center>&copy; Gazette</center>""",
    "bare": f"<h1>{HEADLINE}</h1><p>{A}<p>{B}<p>{C}",
    "wrapped in a form": f"""<form id="page"><div class="menu">{MENU}</div><div id="content"><h1>{HEADLINE}</h1>
        <div>{A}</div><div>{B}</div><div>{C}</div></div><div class="footer">Write to us.</div></form>""",
    "several containers": f"""<article><header><h1>{HEADLINE}</h1></header><div><p>{A}</p></div>
        <div class="b"><p>{B}</p></div><blockquote><p>{C}</p></blockquote></article>""",
    "sections named by topic": f"""<nav>{MENU}</nav><article><h1>{HEADLINE}</h1><p>{A}</p><section id="side-effects">
        <p>{B}</p></section><section id="related-work"><p>{C}</p></section><div class="related-posts"><p>{READER_COMMENT}</p>
        </div></article>""",
    "inline adverts": f"""<article><h1>{HEADLINE}</h1><p>{A}</p><span class="ad">Buy two pairs of shoes and get the
        third one for nothing.</span><p>{B}</p><ins class="advert">Fly south <b>this</b> winter.</ins><p>{C}</p>""",
    "adverts inside paragraphs": f"""<article><h1>{HEADLINE}</h1><p>{A[:11]}<span class="ad">Buy two pairs of shoes.
        </span>{A[11:]}</p><p>{B}<a class="sponsored" href="/fly">Fly south this winter.</a></p><p>{C}</p></article>""",
    "a name inside a sentence": f"""<main><h1>{HEADLINE}</h1><p>{A}</p><p><span class="author">{B[:9]}</span>{B[9:]}</p>
        <p>{C}</p><p><span class="author">By Ann Example</span></p></main>""",
}


def lines(markup):
    return [block.text for block in parse_page(markup).blocks]


def pages(spark, htmls):
    return documents(spark, htmls).withColumnRenamed("text", "html")


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_extractor(
        build_weakly_labelled_pages(queries.read_table(spark, corpus, "pages"))
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#x1F600;\n <i>c</i>d</p>e<br>f",
            ["a &amp; b 😀 cd", "e", "f"],
        ),
        (
            '<title>t</title><script>"</p>x"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p>a<span hidden>x</span>b<div style="display: none"><p>y</div>c',
            ["ab", "c"],
        ),
        ("<p><b>a<br><p>b</b>c</p>d</p>e", ["a", "bc", "d", "e"]),
        ("<![unknown[x]]>a < b &c <a href='cut", ["a < b &c"]),
        ("<div>" * 5000 + "deep" + "</span>" * 5000, ["deep"]),
        (
            '<p>a<ins class="ad">x <b>y</b></ins>b</p><p class="ad">c<i class="ad">d</i></p>',
            ["a b", "x y", "cd"],
        ),
    ],
    ids=range(7),
)
def test_parsed_blocks_match_rendered_lines(markup, expected):
    assert lines(markup) == expected


@given(
    st.lists(
        st.sampled_from(
            [*"<>/&a ", *re.findall(r"<[^>]+>", " ".join(PAGES.values())), "<svg>"]
        ),
        max_size=40,
    )
)
@settings(deadline=None, max_examples=500)
def test_feature_extraction_handles_arbitrary_markup(fragments):
    page = parse_page("".join(fragments))
    assert len(describe(page).features) == len(page.blocks)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng, n = np.random.default_rng(seed), 6
    emissions = rng.normal(size=n)
    transitions = rng.normal(size=(2, 2, 2))
    edge_types = rng.integers(0, 2, n)
    scores = transitions[edge_types] + emissions[:, None, None] * [0, 1]
    path_weights = {
        y: np.exp(scores[range(n), (0, *y[:-1]), y].sum())
        for y in product((0, 1), repeat=n)
    }
    model = ChainModel(dict(zip("abcdef", emissions.tolist())), transitions.tolist())
    assert tuple(model.decode(Chain(list("abcdef"), edge_types.tolist()))) == max(
        path_weights, key=path_weights.get
    )
    expected = np.zeros((n, 2, 2))
    for y, weight in path_weights.items():
        expected[range(n), (0, *y[:-1]), y] += weight / sum(path_weights.values())
    assert pair_marginals(np.concatenate([scores[:2], scores]), np.array([2, 0, n]))[
        2:
    ] == pytest.approx(expected)


def test_crf_learns_to_label_ambiguous_items_from_neighbours():
    chains = [
        Chain([[feature], ["?"], ["?"]], [False, True, True])
        for feature in ("yes", "no")
    ]
    model = fit_chains(chains * 20, [[True] * 3, [False] * 3] * 20)
    assert [model.decode(chain) for chain in chains] == [[True] * 3, [False] * 3]


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_from_handwritten_layouts(spark, model, name):
    assert with_main_text(pages(spark, [PAGES[name]]), model).first()["text"].split(
        "\n"
    ) == [HEADLINE, *STORY]


def test_extraction_is_accurate_on_held_out_pages(spark, model):
    held_out = [
        generate_synthetic_page(
            [f"{prose(20 * n + k, 8 + 13 * k % 70)}." for k in range(1 + n % 9)], n
        )
        for n in range(400)
    ]
    texts = collect_by_doc_id(
        with_main_text(pages(spark, [markup for markup, _ in held_out]), model), "text"
    )
    pairs = [
        (set(texts[n].split("\n")), set(text.split("\n")))
        for n, (_, text) in enumerate(held_out)
    ]
    n_correct = sum(len(actual & expected) for actual, expected in pairs)
    assert n_correct / sum(len(actual | expected) for actual, expected in pairs) > 0.93


def test_empty_articles_yield_empty_text_even_when_duplicated(spark, model, corpus):
    markups = [
        row["html"] for row in queries.read_table(spark, corpus, "pages").collect()
    ]
    empty_article_pages = [
        (n, re.sub("(?s)<article>.*</article>", "<article></article>", page))
        for n, page in enumerate(markups)
    ]
    result = with_main_text(pages(spark, empty_article_pages * 2), model)
    assert [row["text"] for row in result.collect()] == [""] * 2 * len(markups)


def test_handles_edge_cases_long_pages_and_empty_input(spark, model):
    paragraphs = [f"{prose(seed, 30)}." for seed in range(5000)]
    long_page = f"<nav>{MENU}</nav><article><p>{'<p>'.join(paragraphs)}"
    texts = collect_by_doc_id(
        with_main_text(
            pages(spark, [long_page, f"<nav>{MENU}</nav>", *EDGE_CASE_TEXTS]), model
        ),
        "text",
    )
    assert [texts[doc_id] for doc_id in range(4)] == ["\n".join(paragraphs), "", "", ""]
    assert (
        with_main_text(
            pages(spark, []),
            fit_extractor(build_weakly_labelled_pages(pages(spark, []))),
        ).collect()
        == []
    )


def test_query_returns_article_text_for_every_page(spark, data):
    data_dir, expected = str(data / "sf0.1"), set()
    for page_id, url, markup in queries.read_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.add((page_id, url, text, len(text)))
    assert set(map(tuple, queries.page_texts(spark, data_dir).collect())) == expected
