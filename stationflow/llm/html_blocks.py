"""Parse an HTML page into a sequence of text blocks in a single linear pass that tolerates malformed markup."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

# Keywords in class, id and role attributes that identify page regions.
REGION_WORDS = {
    "article": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager pagination skip tabs toolbar",
    "header": "brand branding hdr head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ftr imprint legal",
    "sidebar": "aside complementary rail secondary side sidebar widget widgets",
    "related": "more popular recommendations recommended related similar teaser teasers trending",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle adslot adv advert advertisement advertising banner promo promotion sponsor sponsored",
    "form": "form login newsletter search signin signup subscribe subscription",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses thread",
    "sharing": "follow share sharing social",
    "byline": "author bio byline dateline meta tags",
    "hidden": "hidden offscreen",
}
BLOCK_TAGS = frozenset("""
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol option p pre section
    select summary table tbody td tfoot th thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not part of the page's text.
_OPAQUE_TAGS = (
    "iframe noembed noframes noscript script style svg template textarea title".split()
)
# Maps a start tag to the open elements it implicitly closes; other block tags use _CLOSED_BY_ANY_BLOCK.
_IMPLICITLY_CLOSED_BY = {
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
    **dict.fromkeys(["dd", "dt"], {"p", "dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    **dict.fromkeys(["button", "label", "select"], set()),
}
_CLOSED_BY_ANY_BLOCK = {"p", "head", "h1", "h2", "h3", "h4", "h5", "h6"}

_REGION_BY_WORD = {
    word: region for region, words in REGION_WORDS.items() for word in words.split()
}
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?""",
    re.DOTALL,
)
_OPAQUE_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _OPAQUE_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Element(NamedTuple):
    """An HTML element, with its parent's index in ``Page.elements`` and the regions inferred from its attributes.

    Two elements of a page share a ``style`` ID if they and all their ancestors have the same tags and classes.
    """

    tag: str
    parent: int
    depth: int
    regions: frozenset[str]
    classes: str
    style: int


class Block(NamedTuple):
    """The text between two block tags, with entities decoded and whitespace collapsed.

    ``element`` is the index of the deepest element containing the entire block. ``shared_depth`` is the
    depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    element: int
    shared_depth: int
    link_share: float


class Page:
    """A parsed page with its ``title``, ``elements`` and ``blocks``. Element 0 is a synthetic root."""

    def __init__(self, source: str):
        self.title = ""
        self.elements = [Element("", 0, 0, frozenset(), "", 0)]
        self.blocks = []
        self._styles: dict[tuple[int, str, str], int] = {}
        # Stack of open elements, their depths by tag, and the depths of open block elements.
        self._open = [0]
        self._depths = defaultdict(list)
        self._block_depths = [0]
        # State of the current block, including the minimum stack depth since its first text node.
        self._pieces = []
        self._linked = 0
        self._holder = 0
        self._shared_depth = 0
        self._lowest = 0

        pos = 0
        while match := _MARKUP.search(source, pos):
            if match.start() > pos:
                self._add_text(source[pos : match.start()])
            pos, (closing_slash, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if tag in BLOCK_TAGS and self._pieces:
                self._end_block()
            if closing_slash:
                self._end_tag(tag)
            elif tag in _OPAQUE_ENDS:
                if not attributes.endswith("/"):
                    end_match = _OPAQUE_ENDS[tag].search(source, pos)
                    if tag == "title":
                        self.title = " ".join(
                            _decode(source[pos : end_match.start()]).split()
                        )
                    pos = end_match.end()
            elif tag:
                self._start_tag(tag, attributes)
            if tag == "br":
                self._add_text(" ")
        self._add_text(source[pos:])
        if self._pieces:
            self._end_block()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, _CLOSED_BY_ANY_BLOCK)
            while (
                self.elements[self._open[self._block_depths[-1]]].tag in tags_to_close
            ):
                self._close_from(self._block_depths[-1])
        if tag not in _VOID_TAGS:
            parent, depth = self._open[-1], len(self._open)
            regions, classes = (
                _read_attributes(attributes) if attributes else (frozenset(), "")
            )
            style = self._styles.setdefault(
                (self.elements[parent].style, tag, classes), len(self._styles) + 1
            )
            self.elements.append(Element(tag, parent, depth, regions, classes, style))
            self._open.append(len(self.elements) - 1)
            self._depths[tag].append(depth)
            if tag in BLOCK_TAGS:
                self._block_depths.append(depth)

    def _end_tag(self, tag: str) -> None:
        """Close the innermost open ``tag`` element. Inline end tags other than ``</a>`` never close a block element."""
        depths = self._depths[tag]
        if depths and (
            tag in BLOCK_TAGS or tag == "a" or depths[-1] > self._block_depths[-1]
        ):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self.elements[self._open.pop()].tag].pop()
        while self._block_depths[-1] >= depth:
            self._block_depths.pop()
        self._lowest = min(self._lowest, depth - 1)

    def _add_text(self, text: str) -> None:
        text = _decode(text)
        if text and not text.isspace():
            if not self._pieces:
                self._shared_depth, self._lowest = self._lowest, len(self._open) - 1
            self._holder = self._open[self._lowest]
            self._linked += len(text) if self._depths["a"] else 0
        elif not self._pieces:
            return
        self._pieces.append(text)

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        self.blocks.append(
            Block(
                text, self._holder, self._shared_depth, min(self._linked / len(text), 1)
            )
        )
        self._pieces, self._linked = [], 0


def _decode(text: str) -> str:
    """Decode HTML character references. Overlong numeric references are truncated first, as Python may reject them."""
    if "&#" in text:
        text = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)
    return html.unescape(text)


def _read_attributes(attributes: str) -> tuple[frozenset[str], str]:
    """Parse an attribute string and return the inferred page regions and the raw ``class`` value."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    words = [
        word.lower()
        for name in ("class", "id", "role")
        for word in _NAME_WORD.findall(values.get(name, ""))
    ]
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        words.append("hidden")
    return frozenset(filter(None, map(_REGION_BY_WORD.get, words))), values.get(
        "class", ""
    )
