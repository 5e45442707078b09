"""Vectorized word splitting and hashing for batches of texts, with no per-word Python loop."""

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import regex

from partledger.llm.arrays import lengths_to_offsets, find_run_starts, mix64, hash_spans

SPACE, SYMBOL, LETTER, IDEOGRAPH = range(4)

# Later patterns take precedence. Unmatched characters default to SYMBOL.
_CHAR_CLASS_PATTERNS = {
    SPACE: r"\s+",
    LETTER: r"[\p{L}\p{M}\p{N}]+",
    IDEOGRAPH: r"[\p{Han}\p{Hiragana}\p{Katakana}]+",
}
_NUM_CODE_POINTS = 0x110000
_HASH_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Characters:
    """Code points, lowercase forms and character classes for a batch of texts, each followed by a newline."""

    points: np.ndarray
    lowered: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Characters":
        char_classes, lowercase = _build_character_tables()
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32
        )
        indices = code_points.astype(np.intp)
        return cls(
            code_points,
            lowercase.take(indices),
            char_classes.take(indices),
            lengths_to_offsets([len(text) + 1 for text in texts]),
        )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as case-insensitive uint64 hashes and their spans in ``Characters``.

    A word is a run of letters and digits, or one character of a script that is written without spaces.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, characters: Characters, with_symbols: bool = False) -> "Words":
        """Extract and hash the words. With ``with_symbols``, runs of punctuation or other symbols count as words."""
        char_classes = characters.kinds
        is_run_start = char_classes == IDEOGRAPH
        is_run_start[:1] = True
        is_run_start[1:] |= char_classes[1:] != char_classes[:-1]
        run_starts = np.flatnonzero(is_run_start)
        word_runs = np.flatnonzero(
            char_classes[run_starts] >= (SYMBOL if with_symbols else LETTER)
        )
        starts = run_starts[word_runs]
        ends = run_starts[word_runs + 1]
        hashes = np.empty(len(starts), np.uint64)
        for batch_start, batch_end in pairwise(
            [*find_run_starts(starts // _HASH_BATCH_SIZE), len(starts)]
        ):
            offset = starts[batch_start]
            batch = slice(batch_start, batch_end)
            code_points = characters.lowered[offset : ends[batch_end - 1]]
            hashes[batch] = mix64(
                hash_spans(code_points, starts[batch] - offset, ends[batch] - offset)
            )
        return cls(hashes, starts, ends, np.searchsorted(starts, characters.bounds))


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the character class and lowercase form of every code point."""
    lowercase = np.arange(_NUM_CODE_POINTS, dtype=np.uint32)
    all_chars = lowercase.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(_NUM_CODE_POINTS, SYMBOL, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", all_chars):
        lowercase[ord(upper_char)] = ord(upper_char.lower()[0])
    return char_classes, lowercase
