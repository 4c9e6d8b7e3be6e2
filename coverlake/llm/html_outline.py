"""Parse a web page into text blocks and the hashed element subtrees that contain them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_digest

from coverlake.session import register_module_by_value

register_module_by_value(__name__)

# HTML tag categories: void elements, elements that render no prose, and block-level elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template "
    "textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"blockquote", "p", "pre"}
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol section summary table tbody td tfoot "
    "th thead tr ul".split()
)

# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_NON_WRAPPER_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_TAGS = _NON_WRAPPER_TAGS | {"form"}
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "menubar modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")

# An invalid numeric character reference, so long that Python may refuse to convert it to an int.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Outline(NamedTuple):
    """The page structure used for template removal.

    Attributes:
        blocks: text blocks in document order. A block is null if the markup identifies it as
            boilerplate or places it outside the declared article.
        subtrees: one tuple per block element with text: its hash, start block index, exclusive end
            index, and whether it is prose (a paragraph, a heading or part of the declared article).
        declared: whether the markup explicitly identifies the article.
    """

    blocks: list[str | None]
    subtrees: list[tuple[int, int, int, bool]]
    declared: bool


@dataclass(slots=True)
class _Element:
    tag: str
    kind: str
    first: int
    end: int = 0
    digest: bytes = b""
    content: list[bytes] = field(default_factory=list)


def parse_outline(html: str) -> Outline:
    """Parse a page into an outline. As in a browser, malformed markup never raises an error."""
    page = _PageParser()
    page.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    page.close()
    content_mask, declared = _find_article_blocks(page)
    content_cumsum = [0, *accumulate(content_mask)]

    def is_prose(element: _Element) -> bool:
        in_article = (
            declared and content_cumsum[element.end] > content_cumsum[element.first]
        )
        return in_article or element.tag in _PROSE_TAGS

    subtrees = [
        (int.from_bytes(e.digest, signed=True), e.first, e.end, is_prose(e))
        for e in page.elements
    ]
    blocks = [
        block if is_content else None
        for block, is_content in zip(page.blocks, content_mask)
    ]
    return Outline(blocks, subtrees, declared)


def _find_article_blocks(page: _PageParser) -> tuple[list[bool], bool]:
    """Return a mask of candidate main-content blocks and whether the page declares an article."""
    n_blocks = len(page.blocks)
    char_offsets = [0, *accumulate(map(len, page.blocks))]

    def count_per_block(elements: list[_Element]) -> list[int]:
        deltas = [0] * (n_blocks + 1)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.end] -= 1
        return list(accumulate(deltas[:n_blocks]))

    def find_by_kind(kind: str) -> list[_Element]:
        return [element for element in page.elements if element.kind == kind]

    headline_depth = count_per_block(
        [element for element in page.elements if element.tag == "h1"]
    )
    headline_cumsum = [0, *accumulate(headline_depth)]

    def has_headline(element: _Element) -> bool:
        return headline_cumsum[element.end] > headline_cumsum[element.first]

    def is_page_wrapper(element: _Element) -> bool:
        text_fraction = (
            char_offsets[element.end] - char_offsets[element.first]
        ) / char_offsets[-1]
        has_main_content = (
            has_headline(element) if headline_cumsum[-1] else text_fraction > 0.9
        )
        return (
            text_fraction > 0.5
            and has_main_content
            and element.tag not in _NON_WRAPPER_TAGS
        )

    boilerplate_depth = count_per_block(
        [e for e in find_by_kind("furniture") if not is_page_wrapper(e)]
    )
    for kind in ("article", "main"):
        candidates = [
            e for e in find_by_kind(kind) if not all(boilerplate_depth[e.first : e.end])
        ]
        if candidates:
            content_depth = count_per_block(
                [e for e in candidates if has_headline(e)] or candidates
            )
            # Treat a nested article as a reader comment on its parent.
            article_depth = count_per_block(find_by_kind("article"))
            flags = zip(content_depth, article_depth, boilerplate_depth, headline_depth)
            return [c > 0 and a < 2 and (not b or h > 0) for c, a, b, h in flags], True
    flags = zip(boilerplate_depth, page.mostly_links, headline_depth)
    return [
        not b and (not mostly_links or h > 0) for b, mostly_links, h in flags
    ], False


def _classify_element(
    tag: str, attributes: dict[str, str | None], in_code: bool
) -> str:
    """Return ``silent`` (ignored), ``furniture`` (boilerplate), ``article`` or ``main``.

    Ordinary elements return an empty string.
    """
    if (
        tag in _IGNORED_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        return "silent"
    if _HIDDEN_STYLE.search(attributes.get("style") or ""):
        return "silent"
    if tag == "main" or attributes.get("role") == "main":
        return "main"
    names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    has_keyword = any(
        word.lower() in _BOILERPLATE_KEYWORDS for word in _NAME_WORD.findall(names)
    )
    # On these elements, keywords describe styling, e.g. "comment" in syntax-highlighted code.
    is_exempt = in_code or tag in _HEADING_TAGS or tag in ("html", "body")
    if (has_keyword and not is_exempt) or tag in _BOILERPLATE_TAGS:
        return "furniture" if tag in _BLOCK_TAGS else "silent"
    return "article" if tag == "article" else ""


class _PageParser(HTMLParser):
    """Collects text blocks and records each non-empty block element when it closes."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[str] = []
        self.mostly_links: list[bool] = []
        self.elements: list[_Element] = []
        self._open = [_Element("", "", 0)]
        self._open_blocks = self._open[:]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._silenced = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._silenced:
            self._end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        in_code = bool(self._open_tags["pre"] or self._open_tags["code"])
        element = _Element(
            tag, _classify_element(tag, dict(attrs), in_code), len(self.blocks)
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        self._silenced += element.kind == "silent"
        if tag in _BLOCK_TAGS and not self._silenced:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._silenced:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard a truncated trailing tag or comment, which would otherwise be emitted as text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        while len(self._open) > 1:
            self._close_innermost()
        self._end_block()

    def _close_innermost(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._silenced -= element.kind == "silent"
        if element is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop()
            if element.content:
                # Exclude attributes, because a menu marks a different entry as active on each page.
                hash_input = b"\0".join([element.tag.encode(), *element.content])
                element.digest = xxh3_64_digest(hash_input)
                element.end, element.content = len(self.blocks), []
                self._open_blocks[-1].content.append(element.digest)
                self.elements.append(element)
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(text)
            self.mostly_links.append(self._link_chars > 0.6 * len(text))
            self._open_blocks[-1].content.append(text.encode())
        self._pieces, self._link_chars = [], 0
