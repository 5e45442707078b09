"""Generate labelled sentences to train a PII detector without an annotated corpus. All values are synthetic."""

import random
import string
from collections.abc import Iterator

from partledger.llm.pii.features import PII_CUES, NON_PII_CUES
from partledger.llm.pii.patterns import (
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

Example = tuple[str, list[Span]]

# Template placeholders: each key expands to a random character from its alphabet, and ~ expands to a random word.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase,
    "&": "0123456789abcdef",
    "!": "0123456789ABCDEF",
    "*": string.ascii_letters + string.digits,
    "?": string.ascii_uppercase + "234567",
}

# Formats that are PII regardless of context.
_DEFINITE_PII_TEMPLATES = {
    "email": (
        *(
            "~@~.com",
            "~.~@~.org",
            "~.##@~#.~.com",
            "~é~@~.fr",
            "ñ~.##@~#.~.es",
            "~@~ü~.de",
            "~ @ ~.com",
        ),
        *(
            "^^^^É.##@^^^^#.^^^^^^.COM",
            "~ [at] ~ [dot] com",
            "~(at)~.de",
            "~.~[at]~[dot]org",
            "~ at ~ dot com",
        ),
    ),
    "ip": (
        *("1##[.]%#[.]1##[.]%#", "%#.1##.#[.]1##"),
        *(
            "2001:&&&:&&&&:&:&&&&:&&&&:&&&:&&&&",
            "fe80::&&&&:&&&&:&&&&:&&&&",
            "2a0#:&&&&::&&",
        ),
    ),
    "phone": (
        *(
            "+1 (###) %##-####",
            "+%# ## #### ####",
            "+%# # ## ## ## ##",
            "+%# (0)%# #######",
            "+%##########",
        ),
        *(
            "+1-%##-%##-####",
            "(###) %##-####",
            "(0%#) #### ####",
            "0% ## ## ## ##",
            "1-8##-%##-####",
        ),
    ),
    "iban": (
        "DE00##################",
        "DE00 #### #### #### #### ##",
        "GB00 ^^^^ #### #### #### ##",
        "ES00" + "#" * 20,
    ),
    "secret": (
        "^^^^????%???????????",
        "~_********#***************************",
        "~-****#***************************",
    ),
}
# Formats that are PII unless preceded by a non-PII cue word.
_LIKELY_PII_TEMPLATES = {
    "card": (
        "################",
        "%###############",
        "%### #### #### ####",
        "%###-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "%##-%##-####",
        "%##.%##.####",
        "%## %## ####",
        "0%# ########",
        "0%##/#######",
    ),
    "national_id": ("###-##-####",),
}
# Formats that are PII only when preceded by a PII cue word.
_AMBIGUOUS_PII_TEMPLATES = {
    "card": ("3##############", "4############"),
    "phone": ("%#########", "%##-####", "%## ### ###", "0%########"),
    "national_id": ("#########", "### ## ####"),
    "secret": (
        "&" * 32,
        "&" * 40,
        "&" * 64,
        "!" * 40,
        "#" + "*" * 23,
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
    ),
}
# Dates, times, amounts, tables, versions, handles and product codes.
_NON_PII_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/1#/20##",
        "20##-0%-1# 1#:3#:0#",
        "19##-20##",
        "19## 19## 20## 20##",
        "1#:4#:2#",
    ),
    *(
        "% ### ###",
        "%#.###.###",
        "%.########",
        "%#.###### %.######",
        "%######",
        "%#######",
        "1#########",
    ),
    *(
        "1############",
        "%# %# %# %# %# %#",
        "%## %# %### % %##",
        "#.# #.# #.# #.# #.#",
        "%#.## %#.## %#.## %#.##",
    ),
    *(
        "978-#-###-#####-#",
        "%.#.#####.####",
        "~@%.#.##",
        "~@~",
        "~ @~",
        "%# @ %.##",
        "&&:&&:&&:&&:&&:&&",
    ),
    *(
        "^^##^^^^####^^^^",
        "^^## #### #### ####",
        "~-~-20##-~-~-~",
        "~/~/20##/0%/~-~",
        "~_~_~_v#_~_~",
        "^^-#######",
    ),
)

_CUE_SEPARATORS = (" ", " ", ": ", ": ", " = ", "=", " number ", " is ", " no. ", " #")
_TRAILING_PUNCTUATION = ("", "", "", "", ".", ",", ".\n", ";", "!!", ")", "***")


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield sentences of random words containing one to three generated values, along with their PII spans."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = _generate_filler(rng), []
        for _ in range(rng.randint(1, 3)):
            kind, cue, value = _generate_mention(rng)
            quote = '"' if rng.random() < (0.3 if cue else 0.05) else ""
            text += (
                rng.choice([cue, cue.title(), cue.upper()])
                + rng.choice(_CUE_SEPARATORS)
                if cue
                else ""
            ) + quote
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += f"{value}{quote}{rng.choice(_TRAILING_PUNCTUATION)} {_generate_filler(rng)}"
        yield text.rstrip(), spans


def _generate_mention(rng: random.Random) -> tuple[str | None, str | None, str]:
    """Return a random ``(kind, cue, value)``. The kind is None for non-PII values, and the cue word is optional."""
    templates = rng.choice(
        [
            _DEFINITE_PII_TEMPLATES,
            _LIKELY_PII_TEMPLATES,
            _AMBIGUOUS_PII_TEMPLATES,
            _NON_PII_TEMPLATES,
        ]
    )
    non_pii_cue = rng.choice(NON_PII_CUES)
    if templates is _NON_PII_TEMPLATES:
        return (
            None,
            rng.choice([None, None, non_pii_cue]),
            _fill_template(rng.choice(_NON_PII_TEMPLATES), rng),
        )
    kind = rng.choice(list(templates))
    value = _fill_template(rng.choice(templates[kind]), rng)
    pii_cue = rng.choice(PII_CUES[kind])
    # A mistyped card number still leaks most of the real one, so some examples keep an invalid check digit.
    if (
        kind == "iban"
        or kind == "card"
        and (rng.random() < 0.5 or passes_luhn(extract_digits(value)))
    ):
        return kind, rng.choice([None, pii_cue]), _fix_checksum(value, kind)
    if templates is _DEFINITE_PII_TEMPLATES:
        return kind, rng.choice([None, None, pii_cue]), value
    cue = rng.choice([None, None, pii_cue, pii_cue, non_pii_cue])
    return (
        (
            kind
            if cue == pii_cue or (cue is None and templates is _LIKELY_PII_TEMPLATES)
            else None
        ),
        cue,
        value,
    )


def _fix_checksum(value: str, kind: str) -> str:
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return next(
        value[:-1] + digit
        for digit in string.digits
        if passes_luhn(extract_digits(value[:-1] + digit))
    )


def _fill_template(shape: str, rng: random.Random) -> str:
    return "".join(
        (
            _generate_word(rng)
            if symbol == "~"
            else rng.choice(_ALPHABETS.get(symbol, symbol))
        )
        for symbol in shape
    )


def _generate_filler(rng: random.Random) -> str:
    words = [
        _generate_word(rng) + rng.choice(_TRAILING_PUNCTUATION)
        for _ in range(rng.choice([0, 1, 3, 6, 9, 9]))
    ]
    return "".join(f"{word} " for word in words)


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
