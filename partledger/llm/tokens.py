"""Tokenize documents and split them into pieces that fit a training sequence."""

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from partledger.llm.arrays import (
    lengths_to_offsets,
    from_binaries,
    from_lists,
    to_lists,
)
from partledger.llm.tasks import Columns, map_partitions, slice_batches

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
ID_TYPE = np.dtype("<u4")

_BYTES_PER_BATCH = 1 << 22
_NEW_CHUNKS_PER_BATCH = 256
_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_LENGTH = 32


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Return ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian uint32) for each piece.

    Each document is tokenized in full and terminated with ``end_id``, so null or empty text yields one token. Only
    documents longer than ``max_tokens`` are split: the first piece holds the remainder and all others are full. Each
    row is a separate document, even if its id is null or duplicated. Other columns are ignored. ``tokenizer_file`` is
    a local JSON file for the ``tokenizers`` library; its contents are broadcast to the executors.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    tokenize_partition = partial(
        _tokenize_and_split, definition=definition, max_tokens=max_tokens, end_id=end_id
    )
    texts = docs.select(docs["doc_id"].cast("long"), "text")
    return map_partitions(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32`` to keep the packing plan much smaller than the corpus."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


class TextEncoder:
    """Tokenizes each distinct word once and caches its token ids, provided this cannot change the result."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_chunk = _supports_chunked_encoding(self._tokenizer)
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. Adds no special tokens and treats null as empty."""
        data, offsets = from_binaries(texts.fill_null("").cast(pa.large_binary()))
        is_boundary = (
            _flag_chunk_starts(data)
            if self._by_chunk
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        dict_encoded = chunks.dictionary_encode()
        ids, token_offsets = from_lists(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            ids.to_numpy().astype(ID_TYPE, copy=False),
            token_offsets[np.searchsorted(boundaries, offsets)],
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each distinct chunk. Short new chunks are cached until the cache is full."""
        # Building the hash table on the input chunks and probing with the cached ones keeps the table much smaller.
        chunk_indices = (
            pc.index_in(self._known, value_set=chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )

        tokenized = map(
            self._tokenize, batched(cache_misses.to_pylist(), _NEW_CHUNKS_PER_BATCH)
        )
        all_chunks = pa.concat_arrays([self._known, cache_misses])
        all_ids = pa.concat_arrays([self._known_ids, *tokenized])
        if len(self._known) < _MAX_CACHED_CHUNKS:
            is_cacheable = pc.less_equal(
                pc.binary_length(all_chunks), _MAX_CACHED_CHUNK_LENGTH
            )
            self._known, self._known_ids = all_chunks.filter(
                is_cacheable
            ), all_ids.filter(is_cacheable)
        return all_ids.take(cache_indices)

    def _tokenize(self, chunks: tuple[bytes, ...]) -> pa.Array:
        texts = [chunk.decode(errors="replace") for chunk in chunks]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(chunks)
        )
        return to_lists(np.array(encoding.ids, np.uint32), lengths_to_offsets(counts))


def _flag_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions in UTF-8 text where a byte-level pre-tokenizer always splits.

    These are whitespace after non-whitespace, and a period or comma after a letter. No boundary is flagged where a
    character's class cannot easily be determined from its bytes.
    """
    flags = np.zeros(len(data) + 1, bool)
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    # Two-byte characters from U+00C0 upwards are never whitespace.
    after_non_space = (prev > ord(" ")) & (prev <= ord("~")) | (prev2 >= 0xC3) & (
        prev2 <= 0xDF
    )
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_space, is_punctuation = (
        (current == ord(first)) | (current == ord(second))
        for first, second in (" \n", ".,")
    )
    flags[2:-1] = is_space & after_non_space | is_punctuation & after_letter
    return flags


def _supports_chunked_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or re.search(r"[ \n.,]", token.content)
            for token in added_tokens
        )
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    max_tokens: int,
    end_id: int,
) -> Iterator[Columns]:
    end_token = np.array([end_id], ID_TYPE)
    for batch in slice_batches(batches, "text", _BYTES_PER_BATCH):
        all_ids, offsets = _get_encoder(definition.value).encode(batch["text"])
        pieces = []
        for doc_id, text_ids in zip(
            batch["doc_id"].to_pylist(), np.split(all_ids, offsets[1:-1])
        ):
            ids = np.concatenate([text_ids, end_token])
            for piece_index, (start, end) in enumerate(
                pairwise([0, *reversed(range(len(ids), 0, -max_tokens))])
            ):
                pieces.append(
                    (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
                )
        yield dict(zip(("doc_id", "piece", "start", "length", "ids"), zip(*pieces)))
