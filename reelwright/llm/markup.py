"""Parse an HTML page into the tokens that :mod:`reelwright.llm.templates` counts.

A token represents a block element's start tag, its end tag, or a text block. It is hashed together with
its ancestor path, so the same tag under a different path produces a different token. The lowest two
bits encode the token kind. The parser accepts any markup and runs in linear time.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

START, END, TEXT = 0, 1, 2
KIND_MASK = 3

# Tag categories: block containers, text blocks, void elements (no end tag), and non-prose content.
CONTAINER_TAGS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup "
    "main menu nav ol section table tbody td tfoot thead tr ul".split()
)
PARAGRAPH_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary th".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)

# Containers used for page layout rather than text structure.
SECTION_TAGS = frozenset(("article", "div", "section"))

# Maps a start tag to the open elements it implicitly closes. Any block element also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_DIGITS = re.compile(r"\d+")

# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")


class Element(NamedTuple):
    """A block element. ``names`` are its classes, id and role; ``parent`` is an index, -1 for the root.

    ``label`` is the tag plus the first name, with digits stripped because they number posts and comments.
    """

    token: int
    tag: str
    label: str
    names: list[str]
    parent: int


class Block(NamedTuple):
    """A run of text inside one element. ``prose`` is the number of characters outside links."""

    token: int
    text: str
    prose: int
    element: int


@dataclass
class Page:
    """A page's tokens in document order, with the elements and blocks they represent. Element 0 is the root."""

    tokens: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


class _OpenTag(NamedTuple):
    tag: str
    element: int
    is_block: bool
    hidden: bool


def _hash_token(parent_token: int, content: str, kind: int) -> int:
    return xxhash.xxh3_64_intdigest(content.encode(), parent_token) >> 3 << 2 | kind


class _PageParser:
    """Stack-based parser for a single page that infers omitted end tags."""

    def __init__(self) -> None:
        self.page = Page([START], [Element(START, "body", "body", [], -1)])
        self.stack = [_OpenTag("body", 0, True, False)]
        self.open_tags: Counter[str] = Counter()
        self.siblings: Counter[tuple[int, str]] = Counter()
        self.pieces: list[str] = []
        self.linked = 0

    def text(self, raw: str) -> None:
        if raw and not self.stack[-1].hidden:
            self.pieces.append(html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)))
            self.linked += len(self.pieces[-1]) if self.open_tags["a"] else 0

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            element_index = self.stack[-1].element
            token = _hash_token(self.page.elements[element_index].token, text, TEXT)
            self.page.tokens.append(token)
            self.page.blocks.append(
                Block(token, text, max(len(text) - self.linked, 0), element_index)
            )
        self.pieces, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr") and not self.stack[-1].hidden:
            self.end_block()
        is_block = tag in CONTAINER_TAGS or tag in PARAGRAPH_TAGS
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag in NON_TEXT_TAGS and attributes.endswith("/"))
        ):
            return
        tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ())) if is_block else ()
        while (
            innermost := self.page.elements[self.stack[-1].element].tag
        ) in tags_to_close:
            self.end(innermost)
        attr_values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        parent = self.stack[-1]
        hidden = parent.hidden or tag in NON_TEXT_TAGS or "hidden" in attr_values
        hidden = (
            hidden
            or "style" in attr_values
            and bool(_HIDDEN_STYLE.search(attr_values["style"]))
        )
        if is_block:
            names = " ".join(
                attr_values.get(name, "") for name in ("class", "id", "role")
            ).split()
            self._add_element(tag, names, parent.element)
        element_index = len(self.page.elements) - 1 if is_block else parent.element
        self.stack.append(_OpenTag(tag, element_index, is_block, hidden))
        self.open_tags[tag] += 1

    def _add_element(self, tag: str, names: list[str], parent: int) -> None:
        """Add an element. Sibling position distinguishes same-label sections and cells, not paragraphs or list items."""
        self.end_block()
        label = " ".join([tag, *(_DIGITS.sub("", name) for name in names[:1])])
        self.siblings[parent, label] += tag in SECTION_TAGS or tag == "td"
        token = _hash_token(
            self.page.elements[parent].token,
            f"{label} {self.siblings[parent, label]}",
            START,
        )
        self.page.tokens.append(token)
        self.page.elements.append(Element(token, tag, label, names, parent))

    def end(self, tag: str) -> None:
        while self.open_tags[tag] and self.pop() != tag:
            pass

    def pop(self) -> str:
        if self.stack[-1].is_block:
            self.end_block()
            self.page.tokens.append(
                self.page.elements[self.stack[-1].element].token | END
            )
        tag = self.stack.pop().tag
        self.open_tags[tag] -= 1
        return tag


def parse_page(markup: str) -> Page:
    """Tokenize a page, decoding character references and collapsing whitespace within each block."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(markup):
        parser.text(markup[position : match.start()])
        position = match.end()
        if match["slash"]:
            parser.end(match["tag"].lower())
        elif match["tag"]:
            parser.start(match["tag"].lower(), match["attributes"])
    parser.text(markup[position:])
    while parser.stack:
        parser.pop()
    return parser.page
