"""Skew-aware operators return the same rows as their standard equivalents and distribute hot keys across tasks."""

import random
from datetime import date, timedelta
from itertools import combinations
from pathlib import Path
from statistics import median_low
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from partledger.defaults import AS_OF
from partledger.operators.bom.explosion import explode, explode_indented
from partledger.operators.bom.structure import count_current_boms, get_current_edges
from partledger.operators.bom.topology import compute_where_used
from partledger.operators.graph import DEFAULT_LABEL_COUNT
from partledger.operators.groups import (
    MAX_GROUP_ROWS_SETTING,
    OrderedGroups,
    ScanSpec,
    get_first_per_group,
    compute_lower_medians,
    scan_all,
    collect_sorted_lists,
)
from partledger.operators.intervals import find_overlapping_pairs
from partledger.operators.joins import (
    join_as_of,
    join_many_to_many,
    join_salted,
    join_summary,
)
from partledger.operators.reach import count_reachable_targets
from partledger.plans import inputs
from partledger.scratch import new_scratch_path, scratch_scope
from partledger.sources.readers import Extracts
from tests.support.comparison import assert_same_rows
from tests.support.plans import get_physical_plan
from tests.support.tables import build_bom_tables, create_dataframe, values


def compute_expected_window_values(rows):
    """Yield each (key, position, value) row with its running count and the previous and next non-null values."""
    for key, position, value in rows:
        group = sorted(row[1:] for row in rows if row[0] == key)
        preceding = [
            other for pos, other in group if pos < position and other is not None
        ]
        following = [
            other for pos, other in group if pos > position and other is not None
        ]
        yield key, position, value, sum(pos <= position for pos, _ in group), (
            preceding or [None]
        )[-1], (following or [None])[0]


@pytest.fixture
def scan(spark):
    return ScanSpec(
        totals={"number": F.lit(1)},
        previous={"before": F.col("value")},
        following={"after": F.col("value")},
    )


def generate_sparse_rows(keys):
    rng = random.Random(0)
    positions = rng.sample(range(400), 400)
    return [
        (rng.choice(keys), position, position if rng.random() < 0.03 else None)
        for position in positions
    ]


@pytest.mark.parametrize("max_group_rows", [1, 50, 1000])
def test_ordered_scan_is_independent_of_group_splitting(
    spark, configure, scan, max_group_rows
):
    configure(MAX_GROUP_ROWS_SETTING, max_group_rows)
    rows = generate_sparse_rows([*["hot"] * 12, *[None] * 6, "a", "b"])
    df = create_dataframe(
        spark, {"key": "string", "place": "int", "value": "int"}, rows
    )
    groups = OrderedGroups.measure(df, ["key"], ["place"])
    assert (groups.oversized is None) == (max_group_rows == 1000)
    assert_same_rows(
        groups.scan(df, scan).collect(), list(compute_expected_window_values(rows))
    )


def test_scan_over_all_rows(spark, scan):
    rows = generate_sparse_rows(["all"])
    df = create_dataframe(
        spark, {"key": "string", "place": "int", "value": "int"}, rows
    )
    assert_same_rows(
        scan_all(df, ["place"], scan).collect(),
        list(compute_expected_window_values(rows)),
    )


def test_medians_are_exact_for_split_groups(spark, configure):
    configure(MAX_GROUP_ROWS_SETTING, 20)
    groups = {
        "hot": random.Random(0).choices(range(200), k=500),
        "even": [4, 1, 9, 9],
        "single": [7],
    }
    rows = [
        (key, value) for key, group in groups.items() for value in (None, *group)
    ] + [(None, 1)]
    medians_df = compute_lower_medians(
        create_dataframe(spark, {"key": "string", "value": "int"}, rows), "key", "value"
    )
    assert values(medians_df) == sorted(
        (key, len(group), median_low(group)) for key, group in groups.items()
    )


def test_first_per_group_applies_limit_before_shuffle(spark):
    first_df = get_first_per_group(
        spark.range(100).withColumn("key", F.col("id") > 0), ["key"], ["id"]
    )
    assert "Partial" in get_physical_plan(first_df).split("Exchange")[-1]
    assert values(first_df) == [(0, False), (1, True)]


@pytest.fixture
def nothing_is_small(configure):
    """Simulate cluster-scale joins on small inputs, keeping Spark's default of not forcing skew join optimization."""
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")


@pytest.mark.usefixtures("nothing_is_small")
def test_aqe_splits_skewed_bom_join_despite_downstream_aggregation(spark):
    headers_df = spark.range(2000).selectExpr(
        "id AS bom_number",
        "id AS parent_material",
        "1 AS plant",
        "'ACTIVE' AS bom_status",
    )
    headers_df = headers_df.withColumns(
        {"valid_from": F.lit(AS_OF), "valid_to": F.lit(AS_OF)}
    )
    items_df = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id div 10, 0) AS bom_number",
        "md5(string(id)) AS component_material",
    )
    counts_df = count_current_boms(get_current_edges(headers_df, items_df, AS_OF))
    assert len(counts_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(counts_df)


@pytest.mark.usefixtures("nothing_is_small")
def test_aqe_splits_hot_key_in_summary_join(spark):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "id"
    )
    joined_df = join_summary(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark):
    left_df = spark.range(60).selectExpr("if(id < 50, 0, id) AS key", "id AS a")
    right_df = spark.range(70).selectExpr("if(id < 40, 0, id) AS key", "id AS b")
    joined_df = join_salted(
        left_df, right_df, "key", spark.sql("SELECT 0L AS key, 1000 AS salt_count")
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows([row[:3] for row in rows], left_df.join(right_df, "key").collect())
    assert len({row.task for row in rows if row.key == 0}) > 2


def test_many_to_many_join_detects_and_distributes_hot_key(spark):
    left_df, right_df = (
        spark.range(100).selectExpr("if(id < 90, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    rows = (
        join_many_to_many(left_df, right_df, "key", busy_pairs=100)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert (
        len(rows) == 90 * 90 + 10
        and len({row.task for row in rows if row.key == 0}) > 2
    )


@pytest.mark.parametrize("indented", [False, True])
def test_explosion_distributes_large_shared_subassembly_across_tasks(
    spark, configure, given, indented
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 16)
    parents = [(f"P{i}", "SUB", 2) for i in range(3000)]
    items = [("SUB", f"C{i}", 3) for i in range(1000)]
    edges_df = inputs.current_edges(
        Extracts(spark, given(**build_bom_tables(*parents, *items))), AS_OF
    )
    paths_df = (
        explode_indented(
            edges_df, edges_df.selectExpr("parent_material AS material_id")
        )
        if indented
        else explode(edges_df)
    )
    total_qty = F.sum("extended_qty" if indented else "path_qty")
    _, counts, quantities = zip(
        *paths_df.groupBy(F.spark_partition_id()).agg(F.count("*"), total_qty).collect()
    )
    assert (sum(counts), sum(quantities)) == (3_004_000, 18_009_000) and max(
        counts
    ) < sum(counts) / 4


def test_where_used_does_not_materialize_pairs_within_cycle(spark):
    size = 40
    cycle = [(f"R{i:02d}", f"R{(i + 1) % size:02d}") for i in range(size)]
    edges_df = create_dataframe(
        spark, {"parent_material": "string", "component_material": "string"}, cycle
    ).coalesce(1)
    finished_goods_df = create_dataframe(
        spark, {"material_id": "string"}, [row[:1] for row in cycle[::5]]
    )
    with scratch_scope(spark):
        counts = values(compute_where_used(edges_df, finished_goods_df))
        scratch_dir = Path(urlparse(new_scratch_path(spark, "probe")).path).parent
        file_row_counts = [
            pq.read_metadata(path).num_rows for path in scratch_dir.rglob("*.parquet")
        ]
    assert counts == [
        (cycle[i][0], 1, size - 1, 8 - (i % 5 == 0), i % 5 or 5) for i in range(size)
    ]
    assert max(file_row_counts) <= 2 * DEFAULT_LABEL_COUNT * size < size * (size - 1)


def test_lists_collected_in_chunks_are_complete_and_sorted(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [f"P{i}" for i in random.Random(0).sample(range(900), 900)]
    rows = [
        *[("hot", name) for name in names],
        *[("hot", None)] * 300,
        (None, "b"),
        (None, ""),
        (None, "Ä"),
    ]
    lists_df = collect_sorted_lists(
        create_dataframe(spark, {"key": "string", "name": "string"}, rows),
        ["key"],
        "name",
    )
    assert values(lists_df) == [
        (None, 3, ",b,Ä"),
        ("hot", 900, ",".join(sorted(names))),
    ]


def test_as_of_join_selects_effective_record(spark):
    timeline_df = create_dataframe(
        spark,
        {"key": "string", "day": "int", "state": "string"},
        [("a", 2, "x"), ("a", 4, None)],
    )
    lookups = [("a", 1), ("a", 2), ("a", 3), ("a", 3), ("a", 4), ("a", None), ("b", 3)]
    joined_df = join_as_of(
        create_dataframe(spark, {"key": "string", "day": "int"}, lookups),
        timeline_df,
        "key",
        "day",
    )
    assert_same_rows(
        joined_df.collect(),
        [(*row, "x" if row in (("a", 2), ("a", 3)) else None) for row in lookups],
    )


def test_overlapping_ranges_match_brute_force(spark, configure):
    configure(MAX_GROUP_ROWS_SETTING, 200)
    rng = random.Random(0)
    starts = [date(2024, 1, 1) + timedelta(rng.randrange(300)) for _ in range(400)]
    ranges = [
        (
            rng.choice([None, None, None, "a"]),
            f"R{i}",
            start,
            start + timedelta(rng.choice([0, 0, 1, 5, 400])),
        )
        for i, start in enumerate(starts)
    ]
    expected = [
        (a[0], min(a[1], b[1]), max(a[1], b[1]), max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(ranges, 2)
        if a[0] == b[0] and max(a[2], b[2]) <= min(a[3], b[3])
    ]
    df = create_dataframe(
        spark,
        {"key": "string", "name": "string", "first": "date", "last": "date"},
        ranges,
    )
    assert_same_rows(
        find_overlapping_pairs(df, ["key"], "name", "first", "last").collect(), expected
    )


@pytest.mark.parametrize("busy_pairs", [0, 100, 10**6])
def test_two_hop_counts_are_independent_of_skew_threshold(spark, busy_pairs):
    rng = random.Random(0)
    via_nodes = [*[0] * 30, *[1] * 15, *range(2, 40)]
    first_hop = {(rng.randrange(60), rng.choice(via_nodes)) for _ in range(150)}
    second_hop = {(rng.choice(via_nodes), rng.randrange(40)) for _ in range(120)}
    pairs = {
        (source, target)
        for source, via in first_hop
        for other_via, target in second_hop
        if via == other_via
    }
    expected = [
        (source, sum(pair[0] == source for pair in pairs))
        for source in {pair[0] for pair in pairs}
    ]
    hop_dfs = create_dataframe(
        spark, {"source": "int", "via": "int"}, first_hop
    ), create_dataframe(spark, {"via": "int", "target": "int"}, second_hop)
    assert_same_rows(count_reachable_targets(*hop_dfs, busy_pairs).collect(), expected)
