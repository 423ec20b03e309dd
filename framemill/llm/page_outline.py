"""Parse an HTML page into text blocks and element subtree hashes."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate, compress
from operator import mul
from typing import NamedTuple

import xxhash

# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content isn't rendered as text.
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)

# Class names such as "has-sidebar" or "tag-cookies" don't describe the element's own role.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Numbers in class names such as "post-17" identify the page, not the layout.
_NUMBER = re.compile("[0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Inputs that make HTMLParser raise: marked sections and overlong numeric character references.
_MARKED_SECTION = re.compile(r"<!\[")
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")


class Subtree(NamedTuple):
    """An element's hash, its block range [`first`, `end`), and whether it overlaps the article."""

    hash: int
    first: int
    end: int
    in_article: bool


class Outline(NamedTuple):
    """A page's text blocks, with None for those the markup identifies as non-article content.

    Pages share a `layout` hash if the path to their article has the same tags and classes.
    """

    blocks: list[str | None]
    subtrees: list[Subtree]
    layout: int


def outline(html: str) -> Outline:
    """Parse a page into an outline, tolerating malformed HTML."""
    parser = _OutlineParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", _MARKED_SECTION.sub("<! [", html)))
    parser.close()
    blocks, elements = parser.blocks, parser.elements

    # Keep wrappers around the main content: they often have names such as "sidebar-layout".
    hidden = covered(
        [e.span for e in elements if e.is_furniture and not e.holds_main], len(blocks)
    )
    block_chars = [0 if hide else len(text) for text, hide in zip(blocks, hidden)]
    visible = _filter_elements_with_text(elements, block_chars)
    if article_spans := _find_article_spans(visible, block_chars):
        in_article = covered(article_spans, len(blocks))
        keep_mask = in_article
        candidates = (
            element
            for element in visible
            if element.is_main or element.tag == "article"
        )
        layout = next(
            element.path for element in candidates if element.span == article_spans[0]
        )
    else:
        containers = [
            element for element in visible if element.tag not in ("", "html", "body")
        ]
        top_candidate = max(
            reversed(containers), key=lambda e: e.prose_chars, default=None
        )
        in_article = covered([top_candidate.span] if top_candidate else [], len(blocks))
        keep_mask = [
            inside or not links
            for inside, links in zip(in_article, parser.mostly_links)
        ]
        layout = top_candidate.path if top_candidate else 0

    prefix_sums = [0, *accumulate(in_article)]
    return Outline(
        [
            text if keep and not hide else None
            for text, keep, hide in zip(blocks, keep_mask, hidden)
        ],
        [
            Subtree(e.hash, *e.span, prefix_sums[e.end] > prefix_sums[e.first])
            for e in elements
        ],
        layout,
    )


def covered(spans: list[tuple[int, int]], n_blocks: int) -> list[bool]:
    """Return a boolean mask of the blocks covered by at least one span."""
    deltas = [0] * (n_blocks + 1)
    for start, end in spans:
        deltas[start] += 1
        deltas[end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:n_blocks])]


@dataclass
class _Element:
    tag: str
    first: int
    end: int = 0
    hash: int = 0
    path: int = 0
    content: list[str] = field(default_factory=list)
    prose_chars: int = 0
    is_furniture: bool = False
    is_main: bool = False
    holds_main: bool = False

    @property
    def span(self) -> tuple[int, int]:
        return self.first, self.end


def _filter_elements_with_text(
    elements: list[_Element], block_chars: list[int]
) -> list[_Element]:
    offsets = [0, *accumulate(block_chars)]
    return [
        element for element in elements if offsets[element.end] > offsets[element.first]
    ]


def _find_article_spans(
    visible: list[_Element], block_chars: list[int]
) -> list[tuple[int, int]]:
    """Return the spans marked up as main content, allowing for teasers that also use <article>."""
    articles = [element for element in visible if element.tag == "article"]
    if titled_spans := [article.span for article in articles if article.holds_main]:
        return titled_spans
    main_spans = [element.span for element in visible if element.is_main]
    if main_spans:
        block_chars = list(map(mul, block_chars, covered(main_spans, len(block_chars))))
    article_spans = [
        article.span for article in _filter_elements_with_text(articles, block_chars)
    ]
    article_chars = sum(compress(block_chars, covered(article_spans, len(block_chars))))
    return article_spans if 4 * article_chars > sum(block_chars) else main_spans


class _OutlineParser(HTMLParser):
    """Collects text blocks, and the elements that contain them in post-order."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[str] = []
        self.mostly_links: list[bool] = []
        self.elements: list[_Element] = []
        self._tags: list[tuple[str, bool]] = []
        self._open = Counter()
        self._ancestors = [_Element("", 0)]
        self._unseen = 0
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._unseen:
            self.handle_endtag("p")
            while self._ancestors[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._ancestors[-1].tag)
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return

        attributes = {name: value or "" for name, value in attrs}
        is_boilerplate = self._is_furniture(tag, attributes)
        is_subtree = (tag in _BLOCK_TAGS or is_boilerplate) and not self._unseen
        self._tags.append((tag, is_subtree))
        self._open[tag] += 1
        self._unseen += tag in _INVISIBLE_TAGS
        if is_subtree:
            self._end_block()
            element = _Element(
                tag, len(self.blocks), content=[tag, attributes.get("class", "")]
            )
            path_segment = f"{tag} {_NUMBER.sub('', attributes.get('class', ''))}"
            element.path = (
                xxhash.xxh3_64_intdigest(path_segment, self._ancestors[-1].path) >> 1
            )
            element.is_furniture = is_boilerplate
            element.is_main = element.holds_main = (
                tag == "main" or attributes.get("role") == "main"
            )
            self._ancestors.append(element)

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            if tag == "p" and not self._unseen:
                self._end_block()
            return
        while self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            if self._open["a"]:
                self._link_chars += len(data.strip())

    def close(self) -> None:
        # A truncated page may leave an incomplete tag or comment in the buffer.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        while self._tags:
            self._pop()
        self._end_block()

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        if tag in ("html", "body", "h1"):
            return False
        if tag in _BOILERPLATE_TAGS or not attributes:
            return tag in _BOILERPLATE_TAGS
        if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
            return True
        if self._open["pre"] or self._open["code"]:
            return False
        names = " ".join(
            attributes.get(attribute, "") for attribute in ("class", "id", "role")
        )
        words = _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))
        return any(word.lower() in _BOILERPLATE_KEYWORDS for word in words)

    def _pop(self) -> str:
        tag, is_subtree = self._tags.pop()
        self._open[tag] -= 1
        self._unseen -= tag in _INVISIBLE_TAGS
        if is_subtree:
            self._end_block()
            self._end_element(self._ancestors.pop(), self._ancestors[-1])
        return tag

    def _end_element(self, element: _Element, parent: _Element) -> None:
        element.end = len(self.blocks)
        if element.end == element.first:
            return
        element.hash = xxhash.xxh3_64_intdigest("\0".join(element.content)) >> 1
        element.content.clear()
        if element.tag == "h1" and (self._open["article"] or self._open["main"]):
            element.holds_main = not any(
                self._open[tag] for tag in ("aside", "footer", "nav")
            )
        parent.holds_main |= element.holds_main
        parent.content.append(str(element.hash))
        if element.end - element.first == 1:
            parent.prose_chars += element.prose_chars
        self.elements.append(element)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(text)
            self.mostly_links.append(2 * self._link_chars > len(text))
            self._ancestors[-1].content.append(text)
            self._ancestors[-1].prose_chars += len(text) - self._link_chars
        self._pieces.clear()
        self._link_chars = 0
