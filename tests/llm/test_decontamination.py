"""Tests for benchmark contamination detection against a brute-force reference."""

import random
import re

import numpy as np
import pytest

from partledger.llm import queries
from partledger.llm.decontamination import (
    OverlapRule,
    drop_contaminated_documents,
    flag_contamination,
)
from tests.llm.support import (
    make_documents,
    generate_prose,
    table,
    with_clashing_columns,
    words,
)
from tests.support.tables import values


def make_benchmark(spark, rows):
    return with_clashing_columns(table(spark, "item_id long, text string", rows))


def reference_matched_positions(text, item, rule):
    """Return the word positions in ``text`` that match ``item`` in any aligned window with enough matches."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", raw_text.lower()) for raw_text in (text, item)
    )
    min_matches = min(len(item_words), rule.window - rule.substitutions)
    matched = set()
    for shift in (
        range(-len(doc_words), len(item_words))
        if len(item_words) >= rule.min_item_words
        else ()
    ):
        positions = [
            i
            for i in range(len(doc_words))
            if 0 <= i + shift < len(item_words)
            and doc_words[i] == item_words[i + shift]
        ]
        for start in positions:
            if (
                len(
                    window := [i for i in positions if start <= i < start + rule.window]
                )
                >= min_matches
            ):
                matched.update(window)
    return matched


@pytest.mark.parametrize(
    "rule",
    [OverlapRule(), OverlapRule(filter_cells=1), OverlapRule(9, 1, ("1111",), 4)],
)
def test_overlaps_with_substitutions_match_brute_force(spark, rule):
    rng = random.Random(0)
    items = [
        words(1000 + seed, length)
        for seed, length in enumerate([5, 8, 11, 15, 30, 150])
    ]
    rows = []
    for doc_id in range(120):
        item, substitution_rate = rng.choice(items), rng.choice([0, 0.1, 0.25, 0.4])
        passage = [
            "other" if rng.random() < substitution_rate else word
            for word in item[rng.choice([0, 0, 2]) :]
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    words(doc_id, rng.randrange(70))
                    + passage
                    + words(-doc_id, rng.randrange(3))
                ),
            )
        )
    items = list(enumerate(map(" ".join, items)))

    expected = []
    for doc_id, text in rows:
        overlaps = [
            (item_id, matched)
            for item_id, item in items
            if (matched := reference_matched_positions(text, item, rule))
        ]
        item_id, matched = overlaps[0] if overlaps else (None, set())
        span = (min(matched, default=None), max(matched, default=None))
        expected.append(
            (doc_id, bool(overlaps), len(overlaps), item_id, len(matched), *span)
        )
    assert (
        values(
            flag_contamination(
                make_documents(spark, rows), make_benchmark(spark, items), rule
            )
        )
        == expected
    )
    assert 20 < sum(row[1] for row in expected) < 100


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask fits"):
        OverlapRule(masks=("111111",))


def test_flags_verbatim_copies_in_sample_corpus_with_few_false_positives(
    spark, sample_dir
):
    items = [
        text
        for (text,) in values(
            spark.read.parquet(f"{sample_dir}/benchmark.parquet"), "text"
        )
    ]
    rows = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    contains_item = np.array([any(item in text for item in items) for _, text in rows])
    flags = np.array(
        [row[1] for row in values(queries.benchmark_contamination(spark, sample_dir))]
    )
    assert (
        contains_item.any()
        and flags[contains_item].all()
        and flags[~contains_item].mean() < 0.01
    )


def test_edge_case_rows_are_evaluated_independently(spark):
    item = generate_prose(1, 20)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, generate_prose(3)),
        (None, generate_prose(4)),
        (5, generate_prose(5)),
        (5, generate_prose(5)),
    ]
    contaminated_rows = [
        (3, item.upper().replace(" ", " | ")),
        (None, item),
        (6, generate_prose(6, 60_000) + " " + item),
    ]
    docs_df = make_documents(spark, clean_rows + contaminated_rows)
    benchmark_df = make_benchmark(
        spark, [(9, item), (9, item), (4, item), (None, None)]
    )
    flagged_df = (
        flag_contamination(docs_df, benchmark_df)
        .filter("contaminated")
        .select("doc_id", "n_items", "item_id", "first_word")
    )
    assert values(flagged_df) == [(None, 2, 4, 0), (3, 2, 4, 0), (6, 2, 4, 60_000)]
    assert values(drop_contaminated_documents(docs_df, benchmark_df)) == values(
        make_documents(spark, clean_rows)
    )


def test_handles_empty_tables(spark):
    assert flag_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, generate_prose(1))])
    ).isEmpty()
    assert values(
        drop_contaminated_documents(
            make_documents(spark, [(1, generate_prose(1))]), make_benchmark(spark, [])
        ),
        "doc_id",
    ) == [(1,)]
