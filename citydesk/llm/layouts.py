"""Data augmentation for the extractor: render known paragraphs in randomly generated site layouts.

The self-labeled pages in a crawl all use semantic tags, so a model trained only on them would overfit to those tags.
This module renders the same text with semantic tags, descriptive class names or opaque ones, surrounded by boilerplate.
The boilerplate is sampled from the same text, so only structural features can distinguish it from the main content.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random

# Maps each page region to its semantic tag and commonly used class names.
_REGIONS = {
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "menu nav navbar breadcrumbs"),
    "notice": ("div", "cookie-notice consent notice popup"),
    "advert": ("div", "ad advert promo sponsored"),
    "share": ("div", "share social tags"),
    "byline": ("p", "byline meta author"),
    "sidebar": ("aside", "sidebar widget related"),
    "form": ("form", "newsletter subscribe search"),
    "comments": ("section", "comments responses discussion"),
    "comment": ("article", "comment reply item"),
    "footer": ("footer", "footer site-footer legal"),
    "page": ("main", "main content wrapper container"),
    "article": ("article", "post entry story article"),
    "text": ("div", "entry-content post-body text"),
}
_INLINE_BOILERPLATE = [
    ("advert", "Sponsored"),
    ("notice", "We use cookies."),
    ("form", "Subscribe"),
]


class _LayoutGenerator:
    def __init__(self, paragraphs: Sequence[str], seed: int):
        self.random = Random(seed)
        self.paragraphs = paragraphs
        self.main_text = []
        self.style = self.random.choice(["semantic", "named", "opaque", "mixed"])
        self.markup: dict[str, tuple[str, str]] = {}

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def words(self, min_words: int, max_words: int) -> str:
        words = self.random.choice(self.paragraphs).split()
        count = self.random.randint(min_words, max_words)
        return " ".join(words[-count:] if max_words > 10 else words[:count])

    def filler(self, tag: str, min_words: int, max_words: int, prefix: str = "") -> str:
        return f"<{tag}>{prefix if self.chance(0.4) else ''} {escape(self.words(min_words, max_words))}</{tag}>"

    def links(self, max_words: int = 2) -> str:
        links = [
            f'<a href="#">{escape(self.words(1, max_words))}</a>'
            for _ in range(self.random.randint(2, 6))
        ]
        return (
            " | ".join(links)
            if self.chance(0.3)
            else f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        )

    def region(self, name: str, *content: str) -> str:
        if name not in self.markup:
            tag, css_classes = _REGIONS[name]
            style = (
                self.random.choice(["semantic", "named", "opaque"])
                if self.style == "mixed"
                else self.style
            )
            css_class = (
                f"x{self.random.randrange(1000)}"
                if style == "opaque"
                else self.random.choice(css_classes.split())
            )
            omit_class = (
                style == "semantic"
                and tag not in ("div", "p", "section")
                or style == "opaque"
                and self.chance(0.2)
            )
            self.markup[name] = tag if style == "semantic" else "div", (
                "" if omit_class else f' class="{css_class}"'
            )
        tag, attributes = self.markup[name]
        return f"<{tag}{attributes}>{''.join(content)}</{tag}>"

    def maybe(self, probability: float, name: str, *content: str) -> str:
        return self.region(name, *content) if self.chance(probability) else ""

    def interruption(self, probability: float) -> str:
        """Render an ad, notice or form with the given probability. These can appear anywhere on the page."""
        if not self.chance(probability):
            return ""
        name, prefix = self.random.choice(_INLINE_BOILERPLATE)
        link = f'<a href="#">{escape(self.words(1, 4))}</a>' * self.chance(0.5)
        if name == "advert" and self.style != "opaque" and self.chance(0.4):
            tag = self.random.choice(["span", "ins"])
            css_class = self.random.choice(_REGIONS[name][1].split())
            return f'<{tag} class="{css_class}">{self.filler("i", 3, 30, prefix)} {link}</{tag}><br>'
        content = self.filler(self.random.choice(["p", "span"]), 3, 30, prefix) + link
        return self.region(
            name, f"<form>{content}<input></form>" if name == "form" else content
        )

    def prose(self, tag: str, text: str) -> str:
        """Record and render a block of main text, occasionally adding an inline link."""
        self.main_text.append(text)
        words = escape(text).split(" ")
        if len(words) > 5 and self.chance(0.2):
            words[1], words[3] = f'<a href="#">{words[1]}', f"{words[3]}</a>"
        return (
            f"{' '.join(words)}<br>"
            if tag == "br"
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )

    def passage(self, paragraph: str, tag: str) -> str:
        """Render a paragraph, optionally followed by elements such as a heading, list, table or ad."""
        parts = [self.prose(tag, paragraph)]
        variant = self.random.randrange(30)
        if variant < 3:
            parts.append(self.prose(self.random.choice(["h2", "h3"]), self.words(1, 8)))
        elif variant < 5:
            list_tag = self.random.choice(["ul", "ol"])
            parts += [
                f"<{list_tag}>",
                *[self.prose("li", self.words(1, 20)) for _ in range(3)],
                f"</{list_tag}>",
            ]
        elif variant < 7:
            parts.append(
                self.prose(
                    self.random.choice(["blockquote", "pre", "figcaption"]),
                    self.words(4, 40),
                )
            )
        elif variant < 8:
            rows = [
                "".join(self.prose(cell, self.words(1, 4)) for _ in range(2))
                for cell in ("th", "td", "td")
            ]
            parts.append(f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>")
        elif variant < 9:
            parts.append(self.region("sidebar", self.filler("h3", 1, 3), self.links(8)))
        elif variant < 10:
            parts.append(
                f"<blockquote>{self.prose('p', self.words(4, 40))}</blockquote>"
            )
        return "".join(parts) + self.interruption(0.06)

    def divided(self, passages: list[str]) -> list[str]:
        """Wrap passages in containers, individually or in small groups. Each container may have a different class."""
        tag, size, n_classes = (
            self.random.choice(options)
            for options in (["section", "div"], [1, 3], [1, 50])
        )
        parts = (
            "".join(passages[start : start + size])
            for start in range(0, len(passages), size)
        )
        return [
            f'<{tag} class="y{self.random.randrange(n_classes)}">{part}</{tag}>'
            for part in parts
        ]

    def comments(self) -> str:
        author_tag = self.random.choice(["a", "b", "p", ""])
        is_nested = self.chance(0.3)
        comments = []
        for _ in range(self.random.randint(1, 6)):
            body = self.filler("p", 4, 90)
            author = self.filler(author_tag, 1, 3, "Reply to") if author_tag else ""
            comments.append(
                self.region(
                    "comment", author, self.region("text", body) if is_nested else body
                )
            )
        return self.region(
            "comments",
            self.filler("h3", 1, 2, "Comments") * self.chance(0.7),
            *comments,
        )

    def article(self, headline: str) -> str:
        header = (
            self.prose(self.random.choice(["h1", "h1", "h1", "h2"]), headline)
            if self.chance(0.85)
            else ""
        )
        header += self.maybe(
            0.3, "byline", self.filler(self.random.choice(["a", "span"]), 2, 5, "By")
        )
        if self.style == "semantic" and self.chance(0.4):
            header = f"<header>{header}</header>"
        tag = self.random.choice(["p"] * 6 + ["div", "br"])
        passages = [self.passage(paragraph, tag) for paragraph in self.paragraphs]
        if self.chance(0.3):
            passages = self.divided(passages)
        body = self.region("text", *passages) if self.chance(0.4) else "".join(passages)
        footer = self.maybe(0.3, "share", self.links()) + self.maybe(
            0.1, "footer", self.filler("p", 3, 12), self.links()
        )
        comments = self.comments() if self.chance(0.6) else ""
        if self.chance(0.15):
            return header + self.region("article", body, footer) + comments
        if self.chance(0.2):
            return self.region("article", header, body, footer, comments)
        return self.region("article", header, body, footer) + comments

    def page(self) -> str:
        headline = self.words(3, 10)
        site = escape(self.words(1, 2))
        logo = self.random.choice(
            [
                f'<h1><a href="/">{site}</a></h1>',
                f"<div>{site}</div>",
                self.filler("p", 3, 12),
            ]
        )
        header = (
            self.maybe(0.7, "header", logo)
            + self.maybe(0.9, "menu", self.links())
            + self.interruption(0.5)
        )
        about = self.filler("p", 8, 60) * self.chance(0.6)
        sidebar = self.maybe(
            0.6,
            "sidebar",
            self.filler("h3", 1, 3),
            about,
            self.links(8) * self.chance(0.8),
        )
        if self.chance(0.08):
            main = (
                self.region("article")
                + self.interruption(0.8)
                + self.comments() * self.chance(0.3)
            )
        else:
            main = self.article(headline)
        columns = self.random.sample([main, sidebar], 2)
        if self.chance(0.1):
            content = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        else:
            content = (
                self.region("page", *columns) if self.chance(0.5) else "".join(columns)
            )
        legal = self.filler(self.random.choice(["p", "span"]), 3, 30, "&copy;")
        footer = self.interruption(0.3) + self.maybe(
            0.9, "footer", self.links() * self.chance(0.5), legal
        )
        title = self.random.choice(
            [escape(headline), f"{escape(headline)} | {site}", site]
        )
        return f"<html><head><title>{title}</title></head><body>{header}{content}{footer}</body></html>"


def generate_synthetic_page(paragraphs: Sequence[str], seed: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and its main text, which may be empty. Requires at least one paragraph."""
    generator = _LayoutGenerator(paragraphs, seed)
    return generator.page(), "\n".join(generator.main_text)
