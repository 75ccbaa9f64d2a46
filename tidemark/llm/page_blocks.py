"""Web pages as a row of leaf blocks: stretches of text between the tags that start or end a block."""

from __future__ import annotations

import re
from collections.abc import Container
from html.parser import HTMLParser
from typing import NamedTuple

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content a reader does not see as text of the page.
HIDDEN = frozenset("button canvas head iframe math noscript object script select style svg template textarea title".split())
# What an opening tag closes first, and where the search for it ends.
_REPEATED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_NAMED = ("class", "id", "role", "itemprop")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LABEL = "data-main"  # in labelled pages: whether an element's text is main text


class Block(NamedTuple):
    text: str
    around: frozenset[str]  # tags and names of the elements around it
    link_share: float
    main: bool  # its label, in labelled pages


class _Element(NamedTuple):
    tag: str
    around: frozenset[str]
    hidden: bool
    link: bool
    main: bool


class BlockParser(HTMLParser):
    """Collects the blocks of one page; only names in ``known``, if given, are kept.

    Elements that are left open end where a browser would end them: a paragraph where
    the next block starts, a list item at the next one.
    """

    def __init__(self, known: Container[str] | None = None):
        super().__init__(convert_charrefs=True)
        self.known = known
        self.blocks: list[Block] = []
        self.open = [_Element("", frozenset(), False, False, False)]
        self.parts: list[str] = []
        self.linked = 0
        self.main = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self._close({"p"}, BLOCKS - {"p"})
            if tag in _REPEATED:
                self._close(*_REPEATED[tag])
        elif tag == "br":
            self.parts.append("\n")
        elif tag == "a":
            self._close({"a"}, BLOCKS)
        if tag in EMPTY:
            return
        above = self.open[-1]
        names, main = {tag} if tag in BLOCKS else set(), above.main
        for name, value in attrs:
            if name in _NAMED and value:
                names.update(f".{word.lower()[:6]}" for word in _NAME.findall(value[:1000]))
            elif name == LABEL:
                main = value == "yes"
        if self.known is not None:
            names = {name for name in names if name in self.known}
        around = above.around if names <= above.around else above.around | names
        self.open.append(_Element(tag, around, above.hidden or tag in HIDDEN, above.link or tag == "a", main))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
            self._close({tag}, ())
        else:
            self._close({tag}, BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.parts.append(data)
            self.main = self.open[-1].main
            if self.open[-1].link:
                self.linked += len(data)

    def _close(self, tags: Container[str], until: Container[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in until:
                return

    def end_block(self) -> None:
        text = "".join(self.parts)
        words = text.split()
        if words:
            self.blocks.append(Block(" ".join(words), self.open[-1].around, self.linked / len(text), self.main))
        self.parts, self.linked = [], 0


def page_blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """The blocks of a page that have text, in page order."""
    parser = BlockParser(known)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks
