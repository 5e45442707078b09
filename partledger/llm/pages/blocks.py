"""Parse an HTML page into a sequence of visible text blocks, each with its DOM path."""

import re
from collections import defaultdict
from dataclasses import dataclass

from partledger.llm.pages.markup import END, START, parse_attributes, tokenize_html

# HTML element categories: void (no end tag), invisible (never rendered as body text), inline and block-level.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "annotation audio canvas datalist iframe noscript object script select style svg template textarea title "
    "video".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol option p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p pre".split())

# Maps a start tag to the open elements it implicitly closes, in addition to any open <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "option": {"option"},
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Cap the path size, much as browsers cap DOM depth. More deeply nested text is still extracted.
_MAX_PATH_LENGTH = 256


@dataclass(eq=False, slots=True)
class Container:
    """A block-level element. ``path`` holds the tags and dot-prefixed attribute tokens from the root down to it."""

    tag: str
    parent: "Container | None"
    path: frozenset[str]


@dataclass(slots=True)
class Block:
    """Whitespace-normalised text between two block boundaries, with the number of characters inside links."""

    text: str
    linked_chars: int
    container: Container


@dataclass(eq=False, slots=True)
class _OpenElement:
    """An entry on the stack of open elements. ``outer`` is the container in which it was opened."""

    tag: str
    outer: Container
    is_inline: bool
    hides: bool
    has_ended: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in document order, recovering from malformed HTML much as browsers do."""
    parser = _BlockParser()
    for token_type, value, attributes in tokenize_html(html):
        if token_type == START:
            parser.start_element(
                value, parse_attributes(attributes) if attributes else {}
            )
        elif token_type == END:
            parser.end_element(value)
        else:
            parser.add_text(value)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._container = Container("body", None, frozenset())
        self._open: list[_OpenElement] = []
        self._open_by_tag: defaultdict[str, list[_OpenElement]] = defaultdict(list)
        self._hiding = 0
        self._parts: list[str] = []
        self._linked_chars = 0

    def start_element(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self._break_line()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "a":
            self.end_element("a")
        is_inline = self._flows_inline(tag)
        if not is_inline and tag not in INVISIBLE_TAGS:
            while (
                self._container.tag == "p"
                or self._container.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self.end_element(self._container.tag)
            self._break_line()
        is_hidden = (
            tag in INVISIBLE_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        element = _OpenElement(tag, self._container, is_inline, bool(is_hidden))
        self._open.append(element)
        self._open_by_tag[tag].append(element)
        self._hiding += element.hides
        if not is_inline:
            self._container = _create_child_container(self._container, tag, attributes)

    def end_element(self, tag: str) -> None:
        if not self._open_by_tag[tag]:
            if tag == "br":
                self.add_text(" ")
            elif tag == "p":
                self._break_line()
            return
        element = self._open_by_tag[tag][-1]
        if element.is_inline and element.outer is not self._container:
            # Block elements opened inside an inline element, such as a link, stay open after it closes.
            self._release(element)
            return
        while not element.has_ended:
            inner = self._open.pop()
            if not inner.is_inline:
                self._break_line()
            if not inner.has_ended:
                self._release(inner)
            self._container = inner.outer

    def add_text(self, text: str) -> None:
        if not self._hiding and (self._parts or text.strip()):
            self._parts.append(text)
            if self._open_by_tag["a"]:
                self._linked_chars += len(text.strip())

    def end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(text, min(self._linked_chars, len(text)), self._container)
            )
            self._parts, self._linked_chars = [], 0

    def _break_line(self) -> None:
        if not self._hiding:
            self.end_block()

    def _flows_inline(self, tag: str) -> bool:
        """Return whether the tag is inline. Unknown tags are inline within text and block-level elsewhere."""
        if tag in BLOCK_TAGS or tag in INVISIBLE_TAGS:
            return False
        return (
            tag in INLINE_TAGS or bool(self._parts) or self._container.tag in _TEXT_TAGS
        )

    def _release(self, element: _OpenElement) -> None:
        element.has_ended = True
        self._open_by_tag[element.tag].pop()
        self._hiding -= element.hides


def _create_child_container(
    parent: Container, tag: str, attributes: dict[str, str]
) -> Container:
    names = (
        " ".join(attributes.get(name, "") for name in _NAMING_ATTRIBUTES)
        if attributes
        else ""
    )
    tokens = [tag, *[f".{word.lower()}" for word in _NAME_WORD_PATTERN.findall(names)]]
    path = parent.path.union(tokens[: _MAX_PATH_LENGTH - len(parent.path)])
    return Container(tag, parent, path if path != parent.path else parent.path)
