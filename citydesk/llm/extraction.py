"""Extract the main text of web pages using a conditional random field (CRF) over their blocks."""

from __future__ import annotations

import math
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.llm.batches import map_slices, make_text_udf, sanitize_text
from citydesk.llm.crf import Chain, ChainModel, fit_chains
from citydesk.llm.html_blocks import Page, describe, parse_page
from citydesk.llm.layouts import generate_synthetic_page
from citydesk.llm.tables import stored
from citydesk.session import spread

SAMPLE_PAGES = 300
RESTYLED_PAGES = 900
MAX_TRAINING_PAGES = 2_000


def _extract_article_blocks(page: Page) -> list[str]:
    """Return the non-boilerplate blocks of the page's ``<article>``, or an empty list unless it has exactly one."""
    article_blocks = (
        [block for block in page.blocks if "article" in block.element.tags]
        if page.n_articles == 1
        else []
    )
    content_mask = [
        block.element.purposes == {"content"} and block.link_share <= 0.5
        for block in article_blocks
    ]
    return [
        block.text
        for block, is_content in zip(article_blocks, content_mask)
        if is_content or block.element.tag == "h1"
    ] * any(content_mask)


def _sample_distinct_pages(pages: DataFrame, n_pages: int) -> DataFrame:
    """Sample up to ``n_pages`` distinct pages by a hash of their ``html``, shuffling only the sampled pages."""
    hashed = pages.withColumn("draw", F.xxhash64("html"))
    sampled_hashes = hashed.select("draw").distinct().orderBy("draw").limit(n_pages)
    return hashed.join(F.broadcast(sampled_hashes), "draw", "left_semi").distinct()


def build_weakly_labelled_pages(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    restyled_pages: int = RESTYLED_PAGES,
) -> DataFrame:
    """Build training examples of ``html`` and main ``text`` from an unlabelled crawl.

    In a sample of ``sample_pages`` pages, those with an ``<article>`` tag are labelled from it. The sampled text is
    also rendered into about ``restyled_pages`` synthetic layouts, where the labels are known by construction.
    """
    sample = stored(
        _sample_distinct_pages(
            pages.select(sanitize_text("html").alias("html")), sample_pages
        )
    )
    layouts_per_page = math.ceil(restyled_pages / max(sample.count(), 1))

    def label_pages(batch: pa.RecordBatch) -> list:
        examples = []
        for html, page_hash in zip(
            batch["html"].to_pylist(), batch["draw"].to_pylist()
        ):
            page = parse_page(html)
            if article_blocks := _extract_article_blocks(page):
                examples.append((html, "\n".join(article_blocks)))
            if paragraphs := article_blocks[1:] or [
                block.text for block in page.blocks if block.link_share <= 0.5
            ]:
                examples += [
                    generate_synthetic_page(paragraphs, page_hash + index)
                    for index in range(layouts_per_page)
                ]
        return [[html for html, _ in examples], [text for _, text in examples]]

    return map_slices(
        spread(sample), label_pages, "html string, text string", sized_by="html"
    )


def _label_blocks(batch: pa.RecordBatch) -> list:
    chains, labels = [], []
    for html, text in zip(batch["html"].to_pylist(), batch["text"].to_pylist()):
        page, lines = parse_page(html), [
            " ".join(line.split()) for line in text.split("\n")
        ]
        matcher = SequenceMatcher(
            None, [block.text for block in page.blocks], lines, autojunk=False
        )
        matched_indices = {
            start + offset
            for start, _, size in matcher.get_matching_blocks()
            for offset in range(size)
        }
        chains.append(describe(page))
        labels.append([index in matched_indices for index in range(len(page.blocks))])
    return [
        batch["draw"],
        [chain.features for chain in chains],
        [chain.bonded for chain in chains],
        labels,
    ]


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ChainModel:
    """Train the extractor on pages given as ``html`` and main ``text``, with one block per line.

    Up to ``max_pages`` distinct pages are sampled by hash. Features are extracted on the executors and the weights are
    fitted on the driver. Pages with null text are ignored; a model trained on no data extracts nothing.
    """
    pages = labelled_pages.filter("text IS NOT NULL").select(
        sanitize_text("html").alias("html"), sanitize_text().alias("text")
    )
    schema = "draw long, features array<array<string>>, bonded array<boolean>, labels array<boolean>"
    chains = map_slices(
        spread(stored(_sample_distinct_pages(pages, max_pages))),
        _label_blocks,
        schema,
        sized_by="html",
    )
    rows = sorted(chains.collect())
    return fit_chains(
        [Chain(row["features"], row["bonded"]) for row in rows],
        [row["labels"] for row in rows],
    )


def with_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks the model labels as main content, one per line in page order.

    Character references are decoded and whitespace within a block is collapsed to single spaces. Null pages and pages
    without an article produce an empty string. No shuffle is required.
    """

    def extract_main_text(html: str) -> str:
        page = parse_page(html)
        return "\n".join(
            block.text
            for block, is_content in zip(page.blocks, model.decode(describe(page)))
            if is_content
        )

    def extract_batch(html_batch: pa.Array) -> list[str]:
        return list(map(extract_main_text, html_batch.to_pylist()))

    return pages.withColumn("text", make_text_udf(extract_batch, "string")("html"))
