"""Tests for SimHash fingerprints, Golay LSH keys and near-duplicate clustering."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from partledger.llm import golay, queries
from partledger.llm.near_duplicates import (
    drop_near_duplicates,
    compute_simhash,
    build_fingerprint_edges,
    cluster_near_duplicates,
)
from tests.llm.support import make_documents, generate_prose, table
from tests.support.plans import get_physical_plan, written_plans
from tests.support.tables import values

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    lowercase_text = "".join(
        char.lower() if "A" <= char <= "Z" else char for char in text or ""
    )
    words = [
        word
        for word in lowercase_text.translate(dict.fromkeys(range(9, 14), " ")).split(
            " "
        )
        if word
    ]
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "two WORDS",
        "Ärger IST\x0bnicht\x1cklein ÉÉ a",
        "a b a b",
        "very long " * 40_000 + "end",
    ],
    ids=[
        "empty",
        "blank",
        "one word",
        "two words",
        "only ASCII is special",
        "tied votes",
        "long",
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert compute_simhash(text) & ALL_BITS == reference_fingerprint(text)


def test_every_word_decodes_to_a_codeword_within_three_bits():
    codewords = np.zeros(1, np.int64)
    for shift in range(golay.INDEX_BITS):
        codewords = np.concatenate(
            [codewords, codewords ^ golay.GENERATOR_POLYNOMIAL << shift]
        )
    samples = np.random.default_rng(0).integers(1 << golay.WORD_BITS, size=50_000)
    assert (
        np.bitwise_count(
            np.sort(codewords)[golay.find_nearby_codeword_indices(samples)[:, 0]]
            ^ samples
        ).max()
        == 3
    )


def test_fingerprints_within_three_bits_share_an_lsh_key():
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    for centre in (0, ALL_BITS, *map(random.Random(0).getrandbits, [64] * 6)):
        keys, positions = golay.generate_lsh_keys(
            (np.array(flip_masks, np.uint64) ^ np.uint64(centre)).view(np.int64)
        )
        assert len(np.unique(positions[np.isin(keys, keys[positions == 0])])) == len(
            flip_masks
        )


def test_lsh_keys_of_unrelated_fingerprints_rarely_collide():
    keys, _ = golay.generate_lsh_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, size=20_000)
    )
    assert len(keys) < 40 * 20_000 and len(keys) - len(np.unique(keys)) < 100


@pytest.mark.parametrize(("max_distance", "tile_side"), [(3, 512), (3, 4), (1, 512)])
def test_edges_produce_same_connected_components_as_brute_force(
    spark, max_distance, tile_side
):
    rng = random.Random(1)
    flippable_bits = rng.sample(range(63), 16)
    centres = [rng.getrandbits(63) * rng.choice([1, -1]) for _ in range(4)]
    nodes = {
        centre ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(2, 7)))
        for centre in centres * 70
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]
    edges = values(
        build_fingerprint_edges(
            table(spark, "fingerprint long", zip(nodes)), max_distance, tile_side
        )
    )
    expected = reference_connected_components(nodes, similar_pairs)
    assert reference_connected_components(nodes, edges) == expected and 10 < len(
        set(expected.values())
    ) < len(nodes)


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    rows = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    clusters = reference_connected_components(fingerprints, similar_pairs)
    expected = [
        (doc_id, f"{fingerprint:016x}", clusters[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert values(queries.simhash_groups(spark, sample_dir)) == expected


EDGE_CASE_ROWS = [
    *[(5, None), (3, ""), (4, " \n")],
    *[
        (7, generate_prose(1)),
        (7, generate_prose(1)),
        (9, generate_prose(1).upper()),
        (None, generate_prose(1)),
    ],
    *[(None, generate_prose(2)), (7, generate_prose(3))],
]


def test_assigns_every_edge_case_row_to_a_cluster(spark):
    clusters = values(
        cluster_near_duplicates(make_documents(spark, EDGE_CASE_ROWS)),
        "doc_id",
        "component_id",
    )
    assert clusters == [
        (None, None),
        (None, 7),
        (3, 3),
        (4, 3),
        (5, 3),
        (7, 7),
        (7, 7),
        (7, 7),
        (9, 7),
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    deduped_df = drop_near_duplicates(make_documents(spark, EDGE_CASE_ROWS))
    assert values(deduped_df) == values(
        make_documents(
            spark,
            [
                (3, ""),
                (7, generate_prose(1)),
                (None, generate_prose(2)),
                (7, generate_prose(3)),
            ],
        )
    )


def test_deduplication_uses_skew_joins_for_heavily_duplicated_rows(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    rows = [(seed, generate_prose(seed)) for seed in range(20)]
    deduped_df = drop_near_duplicates(make_documents(spark, rows + rows[:1] * 5000))
    assert sorted((row.doc_id, row.text) for row in deduped_df.collect()) == rows
    assert get_physical_plan(deduped_df).count("Join(skew=true)") == 2


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="from 0 to 3"):
        build_fingerprint_edges(table(spark, "fingerprint long", []), max_distance=4)


def test_deduplication_does_not_broadcast_keys_or_retained_documents(spark):
    docs_df = make_documents(
        spark, [(doc_id, generate_prose(doc_id % 20)) for doc_id in range(30)]
    )
    with written_plans(spark) as plans:
        deduped_df = drop_near_duplicates(docs_df)
    (edges_plan,) = [plan for plan in plans if "golay_keys" in plan]
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(20))
    assert "Broadcast" not in edges_plan + plans[-1] + get_physical_plan(deduped_df)


def test_joins_clusters_to_documents_without_broadcast(spark):
    clusters_df = cluster_near_duplicates(
        make_documents(
            spark, [(doc_id, generate_prose(doc_id % 20)) for doc_id in range(30)]
        )
    )
    assert {row.doc_id: row.component_id for row in clusters_df.collect()} == {
        doc_id: doc_id % 20 for doc_id in range(30)
    }
    assert "Broadcast" not in get_physical_plan(clusters_df)
