"""Pattern matching for definite PII (base spans) and possible PII (candidate spans). All scans run in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")

_OBFUSCATED_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at )"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

# Each entry is (kind, prefilter, pattern). The pattern only runs if the text contains a prefilter substring.
_CANDIDATE_PATTERNS = (
    (
        "email",
        "@",
        re.compile(
            r"(?<![\w.%+'-])[\w.%+'-]{1,64}+ ?@ ?[\w-]{1,63}+(?:\.[\w-]{1,63}+){0,8}"
        ),
    ),
    (
        "email",
        ("[at]", "(at)", " dot "),
        re.compile(
            rf"(?<![\w.-])[\w.-]{{1,64}}+{_OBFUSCATED_AT_PATTERN}[\w-]{{1,63}}+(?:{_OBFUSCATED_DOT_PATTERN}[\w-]{{1,63}}+){{1,8}}"
        ),
    ),
    (
        "ip",
        ("[.]",),
        re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    ),
    (
        "ip",
        ":",
        re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])"),
    ),
    (
        "iban",
        string.digits,
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    ),
    (
        "secret",
        string.digits,
        re.compile(
            r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+={0,2}(?!\w)"
        ),
    ),
)

_NUMBER_PATTERN = r"[+(]?[0-9]++(?:[()./-]{1,2}[0-9]++)*+(?:\)(?= [0-9]))?"
_NUMBER_SEQUENCE_PATTERN = re.compile(rf"{_NUMBER_PATTERN}(?: {_NUMBER_PATTERN})*+")
_MAX_NUMBER_PARTS = 6
_DIGIT_COUNTS = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
}


class Span(NamedTuple):
    """A PII span of a given kind, with code point offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches for each base kind, skipping those that fail validation."""
    # Scanning back from each @ finds the same addresses as a pattern that starts with the local part, but avoids its
    # quadratic cost on long words.
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text) if "@" in text else ():
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start() + 1
    if not _contains_any(text, string.digits):
        return
    for match in _IP_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD_PATTERN.finditer(text):
        if 16 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all spans that loosely match a PII format. Candidates may overlap, and most are false positives."""
    for kind, prefilter, pattern in _CANDIDATE_PATTERNS:
        if _contains_any(text, prefilter):
            yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    if _contains_any(text, string.digits):
        for sequence_match in _NUMBER_SEQUENCE_PATTERN.finditer(text):
            yield from _generate_number_candidates(
                sequence_match[0].split(" "), sequence_match.start()
            )


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return _NON_DIGIT_PATTERN.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by card numbers."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN without spaces. A valid IBAN has remainder 1."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _contains_any(text: str, substrings: str | tuple[str, ...]) -> bool:
    return any(map(text.__contains__, substrings))


def _generate_number_candidates(parts: list[str], start: int) -> Iterator[Span]:
    """Yield a span for each run of up to ``_MAX_NUMBER_PARTS`` parts and each kind that matches its digit count."""
    digit_counts = [len(extract_digits(part)) for part in parts]
    for first, first_part in enumerate(parts):
        end, digit_count = start - 1, 0
        for last in range(first, min(first + _MAX_NUMBER_PARTS, len(parts))):
            end, digit_count = (
                end + 1 + len(parts[last]),
                digit_count + digit_counts[last],
            )
            yield from (
                Span(kind, start, end)
                for kind, counts in _DIGIT_COUNTS.items()
                if digit_count in counts
            )
        start += len(first_part) + 1
