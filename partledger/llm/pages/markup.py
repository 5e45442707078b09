"""Tokenize HTML into tags and text in linear time, even when it is malformed.

As in browsers, an unterminated tag or comment extends to the end of the page. This avoids rescanning the input and
keeps the markup of a truncated page from being emitted as text.
"""

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = "start", "end", "text"

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+)                                        # a tag's slash and name,
        ((?: [^>=]++ | =\s*+ (?:"[^"]*+"?|'[^']*+'?|[^\s>]*+) )*+) >?   # and its attributes
        | !-- (?: -?> | .*? (?:--!?>|\Z) )                              # a comment
        | [!?/] [^>]*+ >?                                               # a declaration or the like
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
# End-tag patterns for raw text elements, whose content is not markup and ends only at the matching end tag.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE | re.ASCII)
    for tag in ("script", "style", "textarea")
}
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects strings with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(START, tag, raw_attributes)``, ``(END, tag, "")`` and ``(TEXT, decoded_text, "")`` tokens.

    Comments, declarations and the content of script, style and textarea elements are skipped. A self-closing tag
    yields both ``START`` and ``END``.
    """
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if position < match.start():
            yield TEXT, _decode_entities(html[position : match.start()]), ""
        position, (slash, name, attributes) = match.end(), match.groups()
        if not name:
            continue
        tag = name.lower()
        if not slash:
            yield START, tag, attributes
        if slash or _is_self_closing(attributes):
            yield END, tag, ""
        elif tag in _RAW_TEXT_END_PATTERNS:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            position = end_match.start() if end_match else len(html)
    if position < len(html):
        yield TEXT, _decode_entities(html[position:]), ""


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name, keeping the first value for duplicate names."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    return {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in matches
    }


def _is_self_closing(attributes: str) -> bool:
    """Check for a self-closing slash. A trailing slash in an unquoted value, as in ``href=/news/``, does not count."""
    return attributes[-2:].lstrip("\"' \t\r\n") == "/"


def _decode_entities(text: str) -> str:
    return unescape(
        _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )
