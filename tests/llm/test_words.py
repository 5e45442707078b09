"""Tests for word tokenization and hashing, and for the helpers that run NumPy code in Spark tasks."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from partledger.llm.documents import collect_deterministic_sample
from partledger.llm.tasks import SLICE_BYTES, slice_batches, make_text_udf
from partledger.llm.words import Characters, Words
from tests.llm.support import table
from tests.support.tables import values


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAÉé1 \n .’—漢😀", max_size=30), max_size=5))
def test_hashes_match_iff_words_match_ignoring_case(texts):
    expected = [regex.findall(r"漢|[abé1]+", text.lower()) for text in texts]
    words = Words.of(Characters.of(texts))
    assert np.diff(words.bounds).tolist() == [len(tokens) for tokens in expected]
    pairs = set(
        zip(
            [word for tokens in expected for word in tokens],
            words.hashes.tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_with_symbols_tokenizes_symbol_runs_as_words():
    words = Words.of(Characters.of(["Well?! No..."]), with_symbols=True)
    assert list(zip(words.starts, words.ends)) == [(0, 4), (4, 6), (7, 9), (9, 12)]


def test_word_hashes_are_position_independent_in_long_text():
    words = Words.of(Characters.of(["some words " * 100_000 + "x" * 600_000]))
    assert sorted(np.unique(words.hashes, return_counts=True)[1]) == [
        1,
        100_000,
        100_000,
    ]


def test_text_udf_treats_null_as_empty_and_replaces_invalid_utf8(spark):
    # The second value is intentionally invalid UTF-8.
    texts_df = table(spark, "raw binary", [(None,), (b"a\xffb",)]).selectExpr(
        "string(raw) AS text"
    )
    assert values(texts_df.select(make_text_udf(spark, list, "string")("text"))) == [
        ("",),
        ("a\ufffdb",),
    ]


def test_slice_batches_preserves_rows_and_limits_slice_size():
    texts = [None, "x" * 3 * SLICE_BYTES, *["y" * 10_000] * 100, ""]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch([texts], ["text"])], "text")
    ]
    assert [text for batch in slices for text in batch] == texts
    assert max(map(len, slices)) <= SLICE_BYTES // 10_000 + 2


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(i % 40,) for i in range(200)]
    first, second = (
        collect_deterministic_sample(
            table(spark, "value long", rows, num_partitions), 12
        )
        for num_partitions in (1, 5)
    )
    assert first == second and len(first) == 12
    assert collect_deterministic_sample(table(spark, "value long", []), 12) == []
