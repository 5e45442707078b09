"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed hashes the words selected by a fixed mask and ignores the rest. The masks are chosen so that at least one
avoids all substitutions in any overlap, so there are no false negatives. Documents and benchmark items are joined on
their seeds, and each candidate alignment is verified word by word. A fixed-size Bloom filter drops nearly all corpus
seeds before the shuffle; a benchmark that saturates the filter slows the job but does not change the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.llm import arrays
from partledger.llm.documents import document_key, unique_column_name
from partledger.llm.tasks import Columns, map_slices, store, decode_texts
from partledger.llm.words import Characters, Words
from partledger.operators.joins import join_many_to_many

_PASSAGE_WORDS = 64
_PAD_WORD = 0
_SEED_MULTIPLIER = 0xD1342543DE82EF95
# Each seed sets three bits in one 64-bit Bloom filter cell. These shifts extract the bit indices from the seed.
_FILTER_BIT_SHIFTS = (46, 52, 58)


def _hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Matching criteria: two texts overlap if ``window`` aligned words have at most ``substitutions`` mismatches.

    Matching ignores case and punctuation, and positions past the end of a text count as mismatches. Items too short
    to meet this threshold must match in full. Items shorter than ``min_item_words`` are not evidence of leakage and
    never match. In ``masks``, 1 marks a hashed word and 0 an ignored word. The Bloom filter has ``filter_cells``
    eight-byte cells.
    """

    window: int = 15
    substitutions: int = 3
    masks: tuple[str, ...] = ("1101111", "110100111", "11101000011")
    min_item_words: int = 8
    filter_cells: int = 1 << 20

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in _hashed_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                placement.isdisjoint(substituted_positions) for placement in placements
            ):
                raise ValueError(
                    f"No mask fits between substitutions at {substituted_positions}."
                )
        if self.min_item_words < min(map(len, self.masks)):
            raise ValueError("min_item_words is shorter than every mask.")


DEFAULT_RULE = OverlapRule()


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and number of matching benchmark items (``n_items``).

    ``item_id`` is the item with the most matched words, with ties broken by smallest id. ``matched_words`` counts
    those words, which span ``first_word`` to ``last_word`` in the document. ``benchmark`` must have ``item_id`` and
    ``text`` columns.

    Null and empty texts never match, and long texts are not truncated. Each row is evaluated on its own text, even if
    its id is null or duplicated. Benchmark rows that share an id, including null, count as one item. Other columns are
    ignored. An empty benchmark flags no documents, and empty input returns an empty result.
    """
    match_struct = F.struct(
        (-F.col("matched_words")).alias("order"),
        "item_id",
        "matched_words",
        "first_word",
        "last_word",
    )
    by_document = _find_overlaps(docs, benchmark, rule).groupBy("document")
    overlaps = by_document.agg(
        F.count("*").alias("n_items"), F.min(match_struct).alias("worst")
    )
    return (
        docs.select("doc_id", document_key().alias("document"))
        .join(store(overlaps), "document", "left")
        .select(
            "doc_id",
            F.isnotnull("worst").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "worst.item_id",
            F.zeroifnull("worst.matched_words").alias("matched_words"),
            "worst.first_word",
            "worst.last_word",
        )
    )


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    join_key = unique_column_name(docs, "document")
    contaminated_keys = store(
        _find_overlaps(docs, benchmark, rule)
        .select(F.col("document").alias(join_key))
        .distinct()
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(contaminated_keys, join_key, "left_anti")
        .drop(join_key)
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return one row per overlapping (``document``, ``item_id``) pair."""
    items = _build_passages(
        benchmark.select(F.col("item_id").alias("owner"), "text"), rule
    )
    items = items.filter(F.col("text_words") >= rule.min_item_words)
    candidates = _build_passages(
        docs.select(document_key().alias("owner"), "text"),
        rule,
        _build_seed_filter(items, rule),
    )

    def explode_seeds(passages: DataFrame, side: str) -> DataFrame:
        return passages.select("passage", F.inline("seeds")).toDF(
            side, "seed", f"{side}_offset"
        )

    alignments = (
        join_many_to_many(
            explode_seeds(candidates, "suspect"), explode_seeds(items, "item"), "seed"
        )
        .select(
            "suspect",
            "item",
            (F.col("item_offset") - F.col("suspect_offset")).alias("shift"),
        )
        .distinct()
        .join(
            candidates.selectExpr(
                "passage AS suspect", "owner.*", "first_word", "words"
            ),
            "suspect",
        )
        .join(
            items.selectExpr(
                "passage AS item",
                "owner AS item_id",
                "text_words",
                "words AS item_words",
            ),
            "item",
        )
    )
    item_id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"place long, text_hash long, item_id {item_id_type}, word long"
    return (
        map_slices(
            alignments, "words", partial(_find_matching_words, rule=rule), schema
        )
        .groupBy(F.struct("place", "text_hash").alias("document"), "item_id")
        .agg(
            F.count_distinct("word").alias("matched_words"),
            F.min("word").alias("first_word"),
            F.max("word").alias("last_word"),
        )
    )


def _build_passages(
    texts: DataFrame, rule: OverlapRule, seed_filter: Broadcast | None = None
) -> DataFrame:
    """Split texts into passages with unique ids, and materialize those with a seed that passes the filter."""
    schema = (
        f"owner {texts.schema['owner'].dataType.simpleString()}, text_words long, first_word long, words binary, "
        "seeds array<struct<seed: long, offset: long>>"
    )
    passages = map_slices(
        texts,
        "text",
        partial(_extract_seeded_passages, rule=rule, seed_filter=seed_filter),
        schema,
    )
    return store(passages.withColumn("passage", F.monotonically_increasing_id()))


def _build_seed_filter(items: DataFrame, rule: OverlapRule) -> Broadcast:
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _FILTER_BIT_SHIFTS
    )
    nonzero_cells = (
        items.select(F.inline("seeds"))
        .groupBy(
            F.expr(f"(seed & {2**32 - 1}) * {rule.filter_cells} >> 32").alias("cell")
        )
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(rule.filter_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return items.sparkSession.sparkContext.broadcast(cells)


def _probe_seed_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that pass the Bloom filter."""
    probed_cells = cells.take((seeds & 2**32 - 1) * len(cells) >> 32)
    positions = np.flatnonzero(probed_cells)
    for shift in _FILTER_BIT_SHIFTS:
        positions = positions[
            probed_cells[positions] >> (seeds[positions] >> shift & 63) & 1 == 1
        ]
    return positions


def _generate_seeds(
    words: Words, rule: OverlapRule, seed_filter: Broadcast | None
) -> Iterator[np.ndarray]:
    """Yield a three-row array per mask: text indices, start positions within each text, and seed hashes."""
    for mask_index, mask in enumerate(rule.masks):
        hashes = np.full(
            max(len(words.hashes) - len(mask) + 1, 0), mask_index, np.uint64
        )
        for offset in _hashed_offsets(mask):
            hashes *= _SEED_MULTIPLIER
            hashes += words.hashes[offset : offset + len(hashes)]
        seeds = hashes.view(np.int64)
        positions = (
            np.arange(len(seeds))
            if seed_filter is None
            else _probe_seed_filter(seeds, seed_filter.value)
        )
        text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        in_bounds = positions + len(mask) <= words.bounds[text_indices + 1]
        yield np.array(
            [text_indices, positions - words.bounds[text_indices], seeds[positions]]
        )[:, in_bounds]


def _extract_seeded_passages(
    batch: pa.RecordBatch, rule: OverlapRule, seed_filter: Broadcast | None
) -> Columns:
    """Extract passages that contain seeds, with enough context in ``words`` to cover every window around each seed."""
    words = Words.of(Characters.of(decode_texts(batch)))
    seed_hits = np.hstack(list(_generate_seeds(words, rule, seed_filter)))
    text_indices, positions, seeds = seed_hits[
        :, np.lexsort([seed_hits[1], seed_hits[0]])
    ]
    passage_starts = positions // _PASSAGE_WORDS * _PASSAGE_WORDS - (rule.window - 1)
    run_starts = arrays.find_run_starts(text_indices, passage_starts)

    word_counts = np.diff(words.bounds)[text_indices[run_starts]]
    word_offsets = passage_starts[run_starts, None] + np.arange(
        _PASSAGE_WORDS + 2 * (rule.window - 1)
    )
    hashes = (
        words.hashes.take(
            words.bounds[text_indices[run_starts], None] + word_offsets, mode="clip"
        ).astype(np.uint32)
        | 1
    )
    hashes[(word_offsets < 0) | (word_offsets >= word_counts[:, None])] = _PAD_WORD
    seed_structs = pa.StructArray.from_arrays(
        [seeds, positions - passage_starts], ["seed", "offset"]
    )
    return {
        "owner": batch["owner"].take(text_indices[run_starts]),
        "text_words": word_counts,
        "first_word": passage_starts[run_starts],
        "words": [row.tobytes() for row in hashes],
        "seeds": arrays.to_lists(seed_structs, np.append(run_starts, len(seeds))),
    }


def _find_matching_words(batch: pa.RecordBatch, rule: OverlapRule) -> Columns:
    """Return one row per document word that matches its aligned item word in a window meeting the match threshold."""
    doc_words, item_words = (
        arrays.from_binaries(batch[name])[0].view(np.uint32).reshape(len(batch), -1)
        for name in ("words", "item_words")
    )
    width = doc_words.shape[1]
    item_offsets = np.arange(width) + batch["shift"].to_numpy()[:, None]
    is_match = doc_words == np.take_along_axis(item_words, item_offsets % width, axis=1)
    is_match &= (doc_words != _PAD_WORD) & (item_offsets >= 0) & (item_offsets < width)

    min_matches = np.minimum(
        batch["text_words"].to_numpy(), rule.window - rule.substitutions
    )
    matching_windows = (
        sliding_window_view(is_match, rule.window, axis=1).sum(axis=2)
        >= min_matches[:, None]
    )
    padded = np.pad(matching_windows, [(0, 0), (rule.window - 1, rule.window - 1)])
    row_indices, word_offsets = np.nonzero(
        is_match & sliding_window_view(padded, rule.window, axis=1).any(axis=2)
    )
    key_columns = {
        name: batch[name].take(row_indices)
        for name in ("place", "text_hash", "item_id")
    }
    return key_columns | {
        "word": batch["first_word"].to_numpy()[row_indices] + word_offsets
    }
