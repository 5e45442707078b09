"""Tests that similarity joins match a brute-force comparison of all pairs."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from partledger.operators.groups import MAX_GROUP_ROWS_SETTING
from partledger.operators.similarity.edits import find_pairs_within_two_edits
from partledger.operators.similarity.sets import SMALL_SET_THRESHOLD, find_similar_pairs
from partledger.plans.suppliers.records import supplier_fuzzy_matches
from partledger.plans.suppliers.sql import GOLDEN_SUPPLIERS
from tests.support.comparison import assert_same_rows, query
from tests.support.tables import create_dataframe


def edit_distance(left, right):
    if abs(len(left) - len(right)) > 2:
        return 3
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowded", [1, 1000])
def test_edit_distance_join_matches_brute_force(spark, crowded):
    rng, alphabet = random.Random(0), "abé工𝔸 "
    texts = set()
    for length in [*range(14), 23, 40] * 2:
        base_chars = rng.choices(alphabet, k=length)
        for _ in range(12):
            text = list(base_chars)
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(text) + 1)
                text[position : position + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
            texts.add((rng.choice("xxxy"), "".join(text)))
    rows = [(f"T{i:03d}", *text) for i, text in enumerate(sorted(texts))]
    distances = [
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    ]

    pairs_df = find_pairs_within_two_edits(
        create_dataframe(spark, dict.fromkeys(["id", "block", "text"], "string"), rows),
        crowded,
    )
    assert_same_rows(
        pairs_df.select("a.id", "b.id", "distance").collect(),
        [row for row in distances if row[2] <= 2],
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_supplier_fuzzy_matching_matches_brute_force(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    columns = "sup_id, coalesce(country, ''), name_normalized, coalesce(tax_id, '')"
    golden_records = sorted(
        query(
            data_dir,
            f"SELECT {columns} FROM ({GOLDEN_SUPPLIERS}) WHERE name_normalized != ''",
        )
    )
    expected = []
    for a, b in combinations(golden_records, 2):
        if a[1] == b[1] and (distance := edit_distance(a[2], b[2])) <= 2:
            tax_a, tax_b = (
                re.sub("[^A-Za-z0-9]", "", record[3]).upper() for record in (a, b)
            )
            expected.append(
                (a[0], b[0], distance, tax_a == tax_b if tax_a and tax_b else None)
            )
    assert_same_rows(supplier_fuzzy_matches(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("threshold", [0.6, 0.7, 0.8])
def test_jaccard_similarity_join_matches_brute_force(spark, configure, threshold):
    configure(MAX_GROUP_ROWS_SETTING, 60)
    rng = random.Random(threshold)
    token_sets = [{0, 1, 2, 3}] * 270 + [{0, 1, 2, 3, 4}] * 3
    for size in [
        *range(1, 12),
        SMALL_SET_THRESHOLD - 2,
        SMALL_SET_THRESHOLD + 3,
        SMALL_SET_THRESHOLD + 12,
        90,
    ]:
        base_tokens = rng.sample(range(3 * size), size)
        for _ in range(14):
            sampled_tokens = rng.sample(
                base_tokens, size - rng.randrange(size // 3 + 1)
            )
            token_sets.append(
                {*sampled_tokens, *rng.choices(range(3 * size), k=rng.randrange(3))}
            )
    sets_by_id = {
        f"S{i:03d}": tokens
        for i, tokens in enumerate(rng.sample(token_sets, len(token_sets)))
    }
    expected = [
        (id_a, id_b, len(a & b), len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(sets_by_id.items(), 2)
        if Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    ]
    tokens_df = create_dataframe(
        spark,
        {"id": "string", "token": "int"},
        [(set_id, token) for set_id in sets_by_id for token in sets_by_id[set_id]],
    )
    assert_same_rows(find_similar_pairs(tokens_df, threshold).collect(), expected)


def test_low_similarity_threshold_is_rejected(spark):
    with pytest.raises(ValueError, match="above 0.5"):
        find_similar_pairs(
            create_dataframe(spark, {"id": "string", "token": "int"}, []), 0.5
        )
