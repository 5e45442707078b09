"""Tests for suffix arrays and repeated passage removal against brute-force reference implementations."""

import random
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partledger.llm import queries
from partledger.llm.repeated_passages import remove_repeated_passages
from partledger.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.support import make_documents, generate_prose
from tests.support.tables import values


def reference_passage_removal(rows, min_bytes):
    """Yield (doc_id, size in bytes, removed spans, retained bytes) for each row. Rows must be sorted by ID."""
    seen = set()
    for doc_id, text in rows:
        content = (text or "").encode()
        duplicate_mask = np.zeros(len(content), bool)
        for start in range(len(content) - min_bytes + 1):
            if (window := content[start : start + min_bytes]) in seen:
                duplicate_mask[start : start + min_bytes] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(content), list(
            zip(boundaries[::2], boundaries[1::2])
        ), retained_bytes


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"ab", b"aab", b"\xff", b"abaab" * 4]),
        max_size=40,
    ).map(b"".join)
)
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *suffix_array])
    ]
    assert compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected


def test_sample_corpus_output_matches_brute_force(spark, sample_dir):
    rows = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_passage_removal(rows, 100)
    ]
    assert values(queries.repeated_passage_removal(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("min_bytes", "anchors_per_shard"), [(100, 256), (100, 8), (12, 64)]
)
def test_removes_repeated_passages_regardless_of_sharding(
    spark, min_bytes, anchors_per_shard
):
    rng = random.Random(0)
    passage = generate_prose(0, 40)
    excerpts = [passage[rng.randrange(60) : -rng.randrange(1, 60)] for _ in range(90)]
    texts = [
        generate_prose(seed, 12) + excerpt + generate_prose(-seed, 5)
        for seed, excerpt in enumerate(excerpts)
    ]
    texts += [
        None,
        "",
        "a" * 9000,
        "añ€" * 700,
        generate_prose(500, 6000),
        generate_prose(500, 6000)[777:],
        *[generate_prose(501, 30)] * 40,
    ]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(5)]
    rows = list(enumerate(rng.sample(texts, len(texts)), -20))
    result_df = remove_repeated_passages(
        make_documents(spark, rows), min_bytes, 20_000, anchors_per_shard
    )
    assert values(result_df) == list(reference_passage_removal(rows, min_bytes))


def test_matches_require_min_length_and_do_not_cross_documents(spark):
    text = generate_prose(1)
    rows = [
        (1, text[:99]),
        (2, text[99:150]),
        (3, text[:150]),
        (4, text[:99] + "#"),
        (5, "#" + text[:100]),
    ]
    removed = values(
        remove_repeated_passages(make_documents(spark, rows)), "doc_id", "removed"
    )
    assert removed == [(1, []), (2, []), (3, []), (4, []), (5, [(1, 101)])]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_prose(1)
    rows = [(None, text), *[(8, text)] * 300, (8, generate_prose(2))]
    removed = values(
        remove_repeated_passages(make_documents(spark, rows)), "doc_id", "removed"
    )
    assert removed == [(None, [(0, len(text))]), *[(8, [])] * 301]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
