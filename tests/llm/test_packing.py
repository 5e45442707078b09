"""Tests for tokenization, chunking and sequence packing."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from partledger.llm import queries
from partledger.llm.packing import (
    assemble_sequences,
    find_best_fit_combination,
    pack_pieces,
    plan_sequences,
)
from partledger.llm.tables import default_tokenizer_file
from partledger.llm.tokens import TextEncoder, tokenize_into_pieces
from tests.llm.support import (
    make_documents,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support.tables import values

FRAGMENTS = [
    *"aZé.,' \n\t1!\u00a0\u2003\x1c\x85×漢😀",
    "  ",
    "'s",
    "'ll",
    "word",
    " the",
    "...",
    "<|endoftext|>",
]
HISTOGRAMS = st.dictionaries(st.integers(1, 20), st.integers(1, 4), max_size=5)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return TextEncoder(reference_tokenizer.to_str()), reference_tokenizer


def sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_word_cache_does_not_change_token_ids(both_encoders, texts):
    caching_encoder, reference_tokenizer = both_encoders
    token_ids, offsets = caching_encoder.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(token_ids, offsets[1:-1])
    ] == expected


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.integers(0, 40))
def test_best_fit_combination_is_optimal(histogram, capacity):
    best_fit = find_best_fit_combination(histogram, capacity)
    subset_sums = map(
        sum,
        product(
            *[
                range(0, length * count + 1, length)
                for length, count in histogram.items()
            ]
        ),
    )
    assert sum(best_fit.elements()) == max(
        total for total in subset_sums if total <= capacity
    ) and best_fit <= Counter(histogram)


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_packing_plan_assigns_every_piece_in_bounded_steps(histogram, scale_factor):
    histogram = {length: count * scale_factor for length, count in histogram.items()}
    plan = list(plan_sequences(histogram, 20))
    assigned_counts = Counter()
    for combination, num_sequences in plan:
        assert sum(combination.elements()) <= 20
        assigned_counts.update(
            {length: count * num_sequences for length, count in combination.items()}
        )
    assert assigned_counts == histogram and len(plan) <= 20


def test_minimum_slack_packing_outperforms_first_fit_decreasing():
    assert (
        sum(
            num_sequences
            for _, num_sequences in plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10)
        )
        == 2
    )


def test_packs_sample_corpus_losslessly_with_high_utilization(
    spark, sample_dir, tokenizer
):
    expected = []
    for doc_id, text in values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(token_ids) % 2048 or 2048, len(token_ids), 2048)]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            expected.append(
                (doc_id, piece_index, start, len(piece), zlib.crc32(piece.tobytes()))
            )
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert (
        values(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= 1.005 * sum(lengths) / 2048 + 1


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    rows = [(1, None), (2, ""), (None, "no id"), (3, "twice"), (3, "twice")]
    rows += [(4, " a" * 15), (5, " a" * 16), (6, generate_prose(6, 9000))]
    pieces_df = tokenize_into_pieces(
        make_documents(spark, rows), default_tokenizer_file(), max_tokens=16
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df), capacity=16)
    assert max(sequence_lengths(packed_df)) == 16
    assert values(packed_df.select("row", "lane").distinct()) == [("extra", "extra")]
    assert values(
        packed_df.filter("doc_id IN (4, 5)"), "doc_id", "piece", "length"
    ) == [(4, 0, 16), (5, 0, 1), (5, 1, 16)]

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(list)
    expected = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in values(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        actual[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
    assert actual == expected


def test_identical_pieces_with_null_id_are_numbered_across_multiple_buckets(spark):
    packed_df = pack_pieces(
        table(spark, "doc_id long, piece int, length long", [(None, 0, 4)] * 800, 16),
        capacity=16,
    )
    assert sequence_lengths(packed_df) == [16] * 200
    assert (
        spark.read.schema("lane long")
        .parquet(*packed_df.inputFiles())
        .distinct()
        .count()
        >= 4
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(
        tokenize_into_pieces(make_documents(spark, []), default_tokenizer_file())
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        pack_pieces(
            table(spark, "doc_id long, piece int, length long", [(1, 0, length)]),
            capacity=16,
        )
