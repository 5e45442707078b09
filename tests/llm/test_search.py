"""Tests for bit-sliced arithmetic and top-k search against brute-force reference implementations."""

import math
import random

import duckdb
import numpy as np
import pytest

from partledger.llm import bit_slices, queries, sql
from partledger.llm.search import build_index, search_top_k
from tests.llm.support import table, with_clashing_columns
from tests.support.plans import get_physical_plan
from tests.support.tables import values


def make_vectors(spark, rows):
    return with_clashing_columns(
        table(spark, "vec_id long, embedding array<float>", rows)
    )


def reference_top_k(rows, query_rows, k):
    def score(left, right):
        return sum(
            math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(left, right)
        )

    for query_id, query in sorted(query_rows):
        top_k = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize(
    ("attributes", "limit"), [(8, 1), (24, 3), (40, 1000), (8, 2**29)]
)
def test_bit_sliced_inner_products_are_exact(attributes, limit):
    rows, weights = np.split(
        np.random.default_rng(0).integers(-limit, limit, (137, attributes)), [130]
    )
    scores = bit_slices.weighted_sums(
        bit_slices.subset_sums(bit_slices.to_slices(rows.T)), weights
    )
    all_indices = np.indices((7, 130)).reshape(2, -1)
    assert np.array_equal(
        bit_slices.values_at(scores, *all_indices), (weights @ rows.T).ravel()
    )


def test_search_on_sample_embeddings_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = sorted(connection.sql(sql.NEAREST_EMBEDDINGS_SQL).fetchall())
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert values(result_df) == expected and "Join" not in get_physical_plan(result_df)


def test_breaks_ties_by_lowest_id_across_blocks_and_tiles(spark):
    rng = random.Random(0)
    rows = [
        (vec_id, rng.choices([-0.5, 0.0, 0.25], k=3))
        for vec_id in rng.sample(range(-200, 200), 400)
    ]
    index = build_index(make_vectors(spark, rows), block_components=600)
    result_df = search_top_k(index, make_vectors(spark, rows[:90]), tile_queries=40)
    assert values(result_df) == list(reference_top_k(rows, rows[:90], 10))


def test_search_handles_edge_cases_and_skips_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, -1.5]),
        (2, []),
        (3, [0.5] * 20),
        (4, [-(2.0**-12)]),
        (4, [-(2.0**-12)]),
        (5, [1e6, 1e6]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [3e38]),
        (None, [1.0]),
    ]
    vectors_df = make_vectors(spark, valid_rows + invalid_rows)
    expected = list(reference_top_k(valid_rows, dict(valid_rows).items(), 10))
    assert values(search_top_k(build_index(vectors_df), vectors_df)) == expected


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_vector_df = make_vectors(spark, [(1, [1.0])])
    empty_df = make_vectors(spark, [])
    for vectors_df, queries_df in [
        (single_vector_df, empty_df),
        (empty_df, single_vector_df),
        (single_vector_df, single_vector_df),
    ]:
        assert search_top_k(build_index(vectors_df), queries_df).isEmpty()
