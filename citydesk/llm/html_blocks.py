"""Parse a web page into leaf blocks of visible text and extract features that separate articles from boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field, replace
from functools import lru_cache
from html.parser import HTMLParser

from citydesk.llm.crf import Chain

# HTML tags grouped by how browsers render them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 legend li ol p pre summary ul".split()
)
_TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header hgroup html main menu nav section".split()
)
_LINE_BREAK_TAGS = _PROSE_TAGS | _TABLE_TAGS | _CONTAINER_TAGS | {"br", "hr"}
# Open elements that each start tag implicitly closes, innermost first, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords that indicate an element's purpose, matched against its tag, class, id and role.
_KEYWORDS_BY_PURPOSE = {
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses reviews",
    "advert": "ad ads adsense adslot advert advertisement advertising adverts promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "form": "form login newsletter search signin signup subscribe subscription",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination share sharing social tags",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget widgets",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "byline": "author byline dateline meta",
    "header": "banner head header logo masthead top topbar",
    "content": "article body content entry main post prose story text",
}
_PURPOSE_BY_KEYWORD = {
    word: purpose
    for purpose, words in _KEYWORDS_BY_PURPOSE.items()
    for word in words.split()
}
# Keywords that can also be article topics. They only match in names made up entirely of layout words.
_AMBIGUOUS_KEYWORDS = frozenset(
    """advertising alert author bottom consent discussion feedback foot form head legal meta popular promotion rail
    recommended related responses reviews search share sharing side social top""".split()
)
_LAYOUT_WORDS = frozenset(_PURPOSE_BY_KEYWORD) | frozenset(
    """area articles bar bio block box button buttons col column container global icons info inner item items left links
    list media module name news outer page panel posts primary right secondary section site slot stories tools wrap
    wrapper""".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER = re.compile(r"\b(?:has|is|no|with|tag|category)-\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_BOILERPLATE_PHRASE = re.compile(
    r"©|\b(?:advertisement|comments?|cookies|log in|newsletter|privacy|reply|share|sign in|sign up|sponsored"
    r"|subscribe)\b"
)


@lru_cache(maxsize=4096)
def _infer_purpose(tag: str, names: str) -> str | None:
    words = {tag}
    for name in _MODIFIER.sub("", names).split():
        parts = set(map(str.lower, _NAME_WORD.findall(name)))
        words |= parts if parts <= _LAYOUT_WORDS else parts - _AMBIGUOUS_KEYWORDS
    matched = (
        set(map(_PURPOSE_BY_KEYWORD.get, words))
        if tag not in ("html", "head", "body")
        else ()
    )
    return next(
        (purpose for purpose in _KEYWORDS_BY_PURPOSE if purpose in matched), None
    )


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the state inherited from its ancestors. Spans the block indices ``[first, end)``."""

    tag: str = ""
    purpose: str | None = None
    purposes: frozenset[str] = frozenset()
    tags: frozenset[str] = frozenset()
    unseen: bool = False
    # The nearest block-level element and the nearest container. Either may be this element itself.
    block: Element | None = None
    container: Element | None = None
    parent: Element | None = None
    # Containers share a path ID if they are reached through the same tags and classes.
    path: int = 0
    first: int = 0
    end: int = 0

    def spans(self, index: int) -> bool:
        return self.first <= index < self.end


@dataclass(slots=True)
class Block:
    """A line of rendered text and its enclosing ``element``."""

    text: str
    link_share: float
    element: Element


@dataclass
class Page:
    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    n_articles: int = 0


@dataclass(slots=True)
class _LineBuffer:
    """Accumulates a block's text fragments, their parent elements and the number of characters inside links."""

    pieces: list[str] = field(default_factory=list)
    holders: list[Element] = field(default_factory=list)
    linked: int = 0

    def block(self, element: Element) -> Block:
        text = " ".join("".join(self.pieces).split())
        # Inline elements determine the block's purpose only if they contain all of its text.
        if all(parent.purposes > element.purposes for parent in self.holders):
            element = replace(
                element,
                purpose=self.holders[0].purpose,
                purposes=self.holders[0].purposes,
            )
        return Block(text, min(self.linked / len(text), 1), element)


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element()
        root.block = root.container = root
        self.page = Page()
        self.stack = [root]
        self.open_tags = Counter()
        self.paths = {}
        # Inline ads are emitted as a separate block after their line so the two can be classified independently.
        self.line = _LineBuffer()
        self.inset = _LineBuffer()

    def end_block(self) -> None:
        if self.line.pieces or self.inset.pieces:
            self.page.blocks += [
                buf.block(self.stack[-1].block)
                for buf in (self.line, self.inset)
                if buf.holders
            ]
            self.line, self.inset = _LineBuffer(), _LineBuffer()

    def close_through(self, tag: str) -> None:
        while self.open_tags[tag]:
            if self.stack[-1].tag in _LINE_BREAK_TAGS and not self.stack[-1].unseen:
                self.end_block()
            element = self.stack.pop()
            element.end = len(self.page.blocks)
            self.open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _LINE_BREAK_TAGS:
            if not self.stack[-1].unseen:
                self.end_block()
            for end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if (
                    tag != "br"
                    and self.stack[-1].block.tag == end_tag
                    and self.stack[-1].tag not in _IGNORED_TAGS
                ):
                    self.close_through(end_tag)
        if tag in _VOID_TAGS:
            return
        parent = self.stack[-1]
        values = {name: value or "" for name, value in attrs}
        is_hidden = bool(values) and (
            "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))
        )
        is_ignored = parent.unseen or is_hidden or tag in _IGNORED_TAGS
        element = Element(
            tag,
            parent.purpose,
            parent.purposes,
            parent.tags,
            is_ignored,
            parent.block,
            parent.container,
        )
        if purpose := _infer_purpose(
            tag,
            " ".join(
                values[name] for name in ("class", "id", "role") if name in values
            ),
        ):
            element.purpose, element.purposes = purpose, parent.purposes | {purpose}
        if tag in _LINE_BREAK_TAGS:
            element.block, element.tags, element.first = (
                element,
                parent.tags | {tag},
                len(self.page.blocks),
            )
        if tag in _CONTAINER_TAGS or tag == "td":
            element.container, element.parent = element, parent.container
            path_key = (
                parent.container.path,
                tag,
                values.get("class", "").partition(" ")[0],
            )
            element.path = self.paths.setdefault(path_key, len(self.paths) + 1)
        self.page.n_articles += tag == "article"
        self.stack.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br") and not self.stack[-1].unseen:
            self.end_block()
        # A misnested inline end tag, such as </b> or </a>, must not close a paragraph opened inside that element.
        if (
            tag in _LINE_BREAK_TAGS
            or tag in _IGNORED_TAGS
            or self.stack[-1].tag not in _LINE_BREAK_TAGS
        ):
            self.close_through(tag)

    def handle_data(self, data: str) -> None:
        parent = self.stack[-1]
        if not parent.unseen:
            is_inline_ad = (
                "advert" in parent.purposes and "advert" not in parent.block.purposes
            )
            buf = self.inset if is_inline_ad else self.line
            buf.pieces.append(data)
            if n_chars := len(data.strip()):
                buf.holders.append(parent)
                buf.linked += n_chars if self.open_tags["a"] else 0
            if is_inline_ad:
                self.line.pieces.append(" ")
        elif parent.tag == "title" and not self.open_tags["svg"]:
            self.page.title += data

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)


def parse_page(html: str) -> Page:
    """Extract a page's visible text in document order, decoding character references and collapsing whitespace.

    Tolerates malformed markup: open elements are closed at the end of input, and a truncated tag or comment is dropped.
    """
    parser = _PageParser()
    parser.feed(html)
    if not re.match(r"<[A-Za-z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    for element in parser.stack:
        element.end = len(parser.page.blocks)
    return parser.page


def _prose_weight(block: Block) -> float:
    """Return the length of a block's non-link text, down-weighted if the markup suggests boilerplate."""
    element = block.element
    factor = (
        1
        if element.purposes <= {"content"}
        else 0.3 if element.purpose == "content" else 0.02
    )
    return (
        len(block.text)
        * (1 - block.link_share)
        * factor
        * (0.02 if "comments" in element.purposes else 1)
    )


def _find_headline(page: Page) -> int | None:
    """Return the headline's block index, if any. Prefers the first top heading that is in the title and not a logo."""
    title = " ".join(page.title.split())

    def score_candidate(index: int) -> int:
        block = page.blocks[index]
        tag = block.element.tag
        in_title = block.text in title
        if tag != "h1" and not (tag in ("h2", "h3") and in_title):
            return 0
        in_content = "content" in block.element.purposes or not block.element.purposes
        return 1 + (tag == "h1") + in_title + (block.link_share < 0.5) + 2 * in_content

    best_index = max(range(len(page.blocks)), key=score_candidate)
    return best_index if score_candidate(best_index) else None


def _relative_position(index: int, element: Element) -> str:
    return (
        "before"
        if index < element.first
        else "inside" if index < element.end else "after"
    )


def describe(page: Page) -> Chain:
    """Extract CRF features for each block from its ancestors, its text and its position relative to page landmarks."""
    blocks = page.blocks
    if not blocks:
        return Chain([], [])
    containers = [block.element.container for block in blocks]
    weights = list(map(_prose_weight, blocks))
    container_weights = Counter()
    link_counts = Counter()
    for block, container, weight in zip(blocks, containers, weights):
        container_weights[container] += weight
        link_counts[container] += block.link_share > 0.5
    path_counts = Counter(container.path for container in container_weights)
    total_weight = sum(weights) + 1

    # The lead is the first prose block after the headline; the frame is the smallest container that spans both.
    headline = _find_headline(page)
    lead_candidates = range(0 if headline is None else headline + 1, len(blocks))
    lead = max(
        lead_candidates, key=lambda index: min(weights[index], 60), default=headline
    )
    frame = containers[lead]
    densest = max(container_weights, key=container_weights.get)
    while headline is not None and not frame.spans(headline):
        frame = frame.parent
    # Purposes of elements that wrap the content, or both the headline and the lead, carry no signal.
    wrapper_purposes = frozenset() if headline is None else frame.purposes
    if containers[lead].purpose == "content":
        wrapper_purposes = containers[lead].purposes

    features = []
    for index, (block, container) in enumerate(zip(blocks, containers)):
        element, text, frame_pos = (
            block.element,
            block.text,
            _relative_position(index, frame),
        )
        headline_pos = (
            "none"
            if headline is None
            else _relative_position(index, Element(first=headline, end=headline + 1))
        )
        own_purposes = element.purposes - wrapper_purposes
        is_link = block.link_share > 0.5
        is_boilerplate = bool(own_purposes - {"content"})
        features.append(
            [
                "bias",
                f"tag={element.tag}",
                *[f"within={tag}" for tag in sorted(element.tags - {"html", "body"})],
                *[f"purpose={purpose}" for purpose in sorted(own_purposes)],
                f"marked={is_boilerplate},headline={index == headline}",
                f"declared={page.n_articles == 1 and 'article' in element.tags and not is_boilerplate and not is_link}",
                f"nearest={element.purpose if element.purpose in own_purposes or element.purpose == 'content' else None}",
                f"length={min(len(text).bit_length(), 10)}",
                f"links={round(block.link_share * 4)}",
                f"sentence={text[-1] in '.!?'}",
                f"stock={len(text) < 200 and bool(_BOILERPLATE_PHRASE.search(text.lower()))}",
                f"headline={headline_pos}",
                f"frame={frame_pos},{frame.purpose == 'content'},{headline is None}",
                f"lead={_relative_position(index, containers[lead])},{container.path == containers[lead].path},{is_link}",
                f"densest={_relative_position(index, densest)},{container.path == densest.path}",
                f"share={int(5 * container_weights[container] / total_weight)}",
                f"container={container.tag},twins={path_counts[container.path] > 1},links={link_counts[container] > 0}",
            ]
        )
    return Chain(
        features,
        [False, *(left is right for left, right in zip(containers, containers[1:]))],
    )
