"""Encode page blocks as hashed input features for the block labeller."""

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np

from partledger.llm.arrays import lengths_to_offsets, concat_ranges
from partledger.llm.pages.blocks import Block, Container
from partledger.llm.words import Characters, Words

WORD_BUCKETS = 2048

_MAX_TREE_DISTANCE = 4


@dataclass(frozen=True)
class EncodedPages:
    """Hashed path features and words for all blocks in a batch of pages.

    ``page_bounds`` holds block offsets. ``path_bounds`` and ``word_bounds`` hold offsets into the hash arrays.
    """

    paths: np.ndarray
    path_bounds: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray
    page_bounds: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[list[Block]]) -> "EncodedPages":
        features = [
            block_features
            for blocks in pages
            for block_features in _extract_path_features(blocks)
        ]
        words = Words.of(
            Characters.of([block.text for blocks in pages for block in blocks])
        )
        return cls(
            np.fromiter(map(_hash_feature, chain.from_iterable(features)), np.int64),
            lengths_to_offsets([len(block_features) for block_features in features]),
            (words.hashes % WORD_BUCKETS).astype(np.intp),
            words.bounds,
            lengths_to_offsets([len(blocks) for blocks in pages]),
        )

    def select(self, page_indices: np.ndarray) -> tuple["EncodedPages", np.ndarray]:
        """Return the selected pages and the original indices of their blocks."""
        block_indices, page_bounds = _select_segments(self.page_bounds, page_indices)
        path_indices, path_bounds = _select_segments(self.path_bounds, block_indices)
        word_indices, word_bounds = _select_segments(self.word_bounds, block_indices)
        return (
            EncodedPages(
                self.paths[path_indices],
                path_bounds,
                self.words[word_indices],
                word_bounds,
                page_bounds,
            ),
            block_indices,
        )


def _select_segments(
    offsets: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lengths = offsets[segment_ids + 1] - offsets[segment_ids]
    return concat_ranges(offsets[segment_ids], lengths), lengths_to_offsets(lengths)


def _extract_path_features(blocks: list[Block]) -> Iterator[list[str]]:
    """Yield each block's DOM path, tree distance from the previous block, and bucketed text and link statistics."""
    sibling_chars: Counter[Container | None] = Counter()
    for block in blocks:
        sibling_chars[block.container.parent] += len(block.text) - block.linked_chars
    max_chars, prev_ancestors = max(sibling_chars.values(), default=0) or 1, []
    for block in blocks:
        ancestors = _get_ancestors(block.container)
        steps_down = next(
            (
                steps
                for steps, container in enumerate(ancestors)
                if container in prev_ancestors
            ),
            None,
        )
        yield [
            *sorted(block.container.path),
            f"leaf:{block.container.tag}",
            f"down:{steps_down}",
            f"up:{None if steps_down is None else prev_ancestors.index(ancestors[steps_down])}",
            f"chars:{min(len(block.text).bit_length(), 11)}",
            f"links:{-(-4 * block.linked_chars // len(block.text))}",
            f"siblings:{4 * sibling_chars[block.container.parent] // max_chars}",
        ]
        prev_ancestors = ancestors


def _get_ancestors(container: Container | None) -> list[Container]:
    ancestors = []
    while container and len(ancestors) <= _MAX_TREE_DISTANCE:
        ancestors.append(container)
        container = container.parent
    return ancestors


@lru_cache(maxsize=1 << 14)
def _hash_feature(feature: str) -> int:
    return zlib.crc32(feature.encode())
