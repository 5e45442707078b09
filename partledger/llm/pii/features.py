"""Extract format and context features for candidate PII spans."""

import ipaddress
import re

from partledger.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Cue words that precede each kind of PII, in English, German, French and Spanish.
PII_CUES = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "server"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social", "taxpayer", "passport"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "secret", "password", "bearer", "apikey"),
}
# Cue words that precede non-PII numbers and codes.
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "isbn",
        "sku",
        "part",
        "ticket",
        "version",
        "build",
    ),
    *(
        "commit",
        "checksum",
        "sha",
        "hash",
        "uuid",
        "timestamp",
        "total",
        "price",
        "population",
    ),
)

_CONTEXT_CHARACTERS = 48
_MAX_CUE_DISTANCE = 8
_WORD_PATTERN = re.compile(r"[^\W_]+")
_DATE_PATTERN = re.compile(
    r"(?<![0-9])(?:(?:19|20)\d\d[./-][01]?\d[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)(?![0-9])"
)
_YEARS_PATTERN = re.compile(r"(?:(?:1[5-9]|20)\d\d\W?)+")


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return the span's numeric feature vector for use with decision trees."""
    return [
        *_extract_format_features(text[span.start : span.end], span.kind),
        *_extract_context_features(text, span),
    ]


def _extract_format_features(value: str, kind: str) -> list[float]:
    digits = extract_digits(value)
    parts = _WORD_PATTERN.findall(value) or [""]
    part_lengths = [len(part) for part in parts]
    return [
        *[kind == known_kind for known_kind in KINDS],
        *[value.count(separator) for separator in " .-/:(@["],
        value.count("(") - value.count(")"),
        len(value),
        len(digits),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        len(set(value)),
        value[0] == "+",
        int(digits[0]) if digits else -1,
        len(parts),
        part_lengths[0],
        part_lengths[len(parts) // 2],
        part_lengths[-1],
        min(part_lengths),
        max(part_lengths),
        parts[-1].isalpha(),
        bool(_DATE_PATTERN.search(value) or _YEARS_PATTERN.fullmatch(value)),
        _is_valid(value, kind),
    ]


def _is_valid(value: str, kind: str) -> bool:
    """Validate a card number, IBAN or IP address. Return False for all other kinds."""
    if kind == "card":
        return passes_luhn(extract_digits(value))
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind != "ip":
        return False
    try:
        ipaddress.ip_address(value.replace("[.]", "."))
    except ValueError:
        return False
    return True


def _extract_context_features(text: str, span: Span) -> list[float]:
    left_context = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].rjust(2)
    right_context = text[span.end : span.end + _CONTEXT_CHARACTERS].ljust(2)
    words_before = _WORD_PATTERN.findall(left_context.lower())[::-1]
    words_after = _WORD_PATTERN.findall(right_context)
    return [
        *map(_character_class, left_context[-2:] + right_context[:2]),
        _distance_to_cue(words_before, PII_CUES[span.kind]),
        _distance_to_cue(words_before, NON_PII_CUES),
        *[
            len(words[0]) if words and words[0].isdigit() else 0
            for words in (words_before, words_after)
        ],
    ]


def _character_class(character: str) -> int:
    if character.isspace():
        return 0
    if character.isalnum():
        return 4 if character.isdigit() else 3
    return 2 if character in "./-:_,+" else 1


def _distance_to_cue(words: list[str], cues: tuple[str, ...]) -> int:
    return next(
        (
            distance
            for distance, word in enumerate(words[:_MAX_CUE_DISTANCE])
            if word in cues
        ),
        _MAX_CUE_DISTANCE,
    )
