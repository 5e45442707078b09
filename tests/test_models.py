"""Tests that models beat their baselines on holdout data, avoid data leakage, and handle edge-case and empty inputs."""

import os
import random
import string
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from partledger.catalog import PLANS_BY_CATEGORY
from partledger.defaults import AS_OF
from partledger.operators.learning.logistic import fit_probability
from partledger.operators.learning.substitutes import SubstituteModel
from partledger.plans import inputs, learning
from partledger.plans.bom.sql import OBSOLETE_ALTERNATES
from partledger.plans.sql import PLACED_LINES, rank_suppliers_by_dedup_key, parse_number
from partledger.scratch import new_scratch_path, scratch_scope
from partledger.sources.readers import Extracts, read_raw_csv
from tests.support.awkward import generate_edge_case_tables
from tests.support.comparison import assert_same_rows, query
from tests.support.tables import (
    build_bom_tables,
    create_dataframe,
    records,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def large_dir():
    """Return the path to a realistic dataset large enough for stable accuracy metrics."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    num_positives = labels.sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_late_delivery_auc_beats_supplier_late_rate_baseline(spark, large_dir):
    history_sql = f"""FROM {PLACED_LINES} WHERE po_date < '2024-07-01' AND actual_delivery_date < '2024-07-01'
               AND promised_delivery_date IS NOT NULL"""
    late_rate_expr = "avg((actual_delivery_date > promised_delivery_date)::INT)"
    supplier_rates = dict(
        query(
            large_dir, f"SELECT supplier_id, {late_rate_expr} {history_sql} GROUP BY 1"
        )
    )
    ((overall_rate,),) = query(large_dir, f"SELECT {late_rate_expr} {history_sql}")
    predictions = learning.predict_late_delivery(spark, large_dir).collect()
    holdout_sql = f"""SELECT po_number, line_number, supplier_id, actual_delivery_date > promised_delivery_date
                    FROM {PLACED_LINES} WHERE po_date >= '2024-07-01' AND promised_delivery_date IS NOT NULL"""
    assert_same_rows([row[:4] for row in predictions], query(large_dir, holdout_sql))

    delivered = [row for row in predictions if row.was_late is not None]
    labels = [row.was_late for row in delivered]
    baseline_auc = area_under_curve(
        [supplier_rates.get(row.supplier_id, overall_rate) for row in delivered], labels
    )
    assert (
        area_under_curve([row.late_probability for row in delivered], labels)
        > baseline_auc
    )


def test_idle_stock_auc_beats_days_idle_baseline(spark, large_dir):
    rows = learning.predict_idle_stock(spark, large_dir).dropna().collect()
    labels = [row.stayed_idle for row in rows]
    baseline_auc = area_under_curve([row.days_idle for row in rows], labels)
    assert (
        area_under_curve([row.idle_probability for row in rows], labels) > baseline_auc
    )


def test_lead_time_imputation_beats_median_baseline(spark, sample_dir):
    days_expr = parse_number("lead_time_days")
    training_sql = (
        f"FROM material_master WHERE {days_expr} > 0 AND created_date < '2022-01-01'"
    )
    ((median,),) = query(
        sample_dir, f"SELECT median({days_expr}::DOUBLE) {training_sql}"
    )
    holdout = (
        learning.impute_lead_times(spark, sample_dir)
        .where("role = 'HOLDOUT'")
        .collect()
    )
    actual, predicted = np.array(
        [(row.actual_days, row.predicted_days) for row in holdout], float
    ).T
    assert (
        len(holdout) > 200
        and np.abs(actual - predicted).mean() < 0.7 * np.abs(actual - median).mean()
    )


def test_material_type_suggestions_beat_majority_class_baseline(spark, sample_dir):
    rows = learning.suggest_material_types(spark, sample_dir).dropna().collect()
    baseline_errors = len(rows) - max(Counter(row.actual_type for row in rows).values())
    assert (
        len(rows) > 200
        and sum(row.actual_type != row.suggested_type for row in rows)
        < 0.4 * baseline_errors
    )


def test_supplier_segments_converge_with_low_within_cluster_variance(spark, sample_dir):
    rows = np.array(
        [row[1:] for row in learning.segment_suppliers(spark, sample_dir).collect()]
    )
    features = (rows[:, :3] - rows[:, :3].mean(0)) / rows[:, :3].std(0)
    segments = rows[:, 3].astype(int)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(4)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() >= 0.97
    assert ((features - centroids[segments]) ** 2).sum() <= 0.55 * (features**2).sum()


def test_matching_finds_injected_duplicates_and_rejects_placeholder_names(
    spark, given, output_dir
):
    # All companies and tax IDs are fictional.
    rng = random.Random(0)
    suppliers = [
        (
            f"F{n:03d}",
            "".join(rng.choices(string.ascii_lowercase, k=14)),
            f"T-{n}",
            rng.choice("ABCDE"),
        )
        for n in range(400)
    ]
    duplicates = [
        (f"{key}c", name.upper(), tax.replace("-", ""), country)
        for key, name, tax, country in suppliers[:40]
    ]
    typos = [
        (f"{key}t", name[:5] + name[6:], tax, country)
        for key, name, tax, country in suppliers[40:60]
    ]
    ambiguous = [(f"{key}u", name, None, None) for key, name, *_ in suppliers[60:64]]
    name_collisions = [
        (f"{key}n", name, f"X{tax}", rng.choice("ABCDE"))
        for key, name, tax, _ in suppliers[64:100]
    ]
    placeholders = [
        (f"V{n}", "One-Time Vendor", f"V-{n}", rng.choice("ABCDE")) for n in range(30)
    ]
    rows = [
        *suppliers,
        *duplicates,
        *typos,
        *ambiguous,
        *name_collisions,
        *placeholders,
    ]
    tables = given(
        supplier_master=records("supplier_id supplier_name tax_id country", *rows)
    )

    scored_df = learning.learn_supplier_matching(spark, tables, output_dir)
    assert values(scored_df.where("decision = 'MATCH'"), "sup_id_b") == sorted(
        row[:1] for row in duplicates + typos
    )
    queue = values(
        read_raw_csv(spark, f"{output_dir}/{learning.MATCH_REVIEW_QUEUE}"), "sup_id_b"
    )
    assert {row[:1] for row in ambiguous} <= set(queue) and not {
        row[:1] for row in placeholders
    } & set(queue)


def test_matching_never_prefers_a_typo_or_merges_conflicting_tax_ids(spark, large_dir):
    scored_df = learning.learn_supplier_matching(spark, large_dir)
    tax_conflicts_df = scored_df.where(
        "tax_agreement = 'DIFFERENT' AND country_agreement = 'SAME'"
    )
    assert set(values(tax_conflicts_df, "decision")) == {("REVIEW",)}
    probabilities = dict(
        values(tax_conflicts_df, "name_agreement", "match_probability")
    )
    assert probabilities["TYPO"] <= probabilities["SAME"]


def test_matching_finds_pairs_within_each_country_and_varies_smoothly_with_group_size(
    spark, given, large_dir
):
    # The added suppliers are fictional.
    new_rows = [
        ("X1", "Quorvex Tools", "AA"),
        ("X2", "Quorvex Tools", "BB"),
        ("X3", "Quorvex Tools", "BB"),
    ]
    new_rows += [("X4", "Quorvex Toolz", "BB")]
    new_rows += [
        (f"{prefix}{n:02d}", prefix * 8, "AA")
        for prefix, size in (("Y", 10), ("Z", 11))
        for n in range(size)
    ]
    existing_rows = pq.read_table(f"{large_dir}/supplier_master.parquet").to_pylist()
    tables = given(
        supplier_master=existing_rows
        + records("supplier_id supplier_name country", *new_rows)
    )
    scored = {
        (row.sup_id_a, row.sup_id_b): row
        for row in learning.learn_supplier_matching(spark, tables).collect()
    }

    assert scored["X2", "X3"].decision != "DISTINCT" != scored["X2", "X4"].decision
    smaller_group_pair = scored["Y00", "Y01"]
    larger_group_pair = scored["Z00", "Z01"]
    assert smaller_group_pair.decision == larger_group_pair.decision != "DISTINCT"
    assert (
        0
        < smaller_group_pair.match_probability - larger_group_pair.match_probability
        < 0.03
    )
    duplicates_sql = (
        f"SELECT supplier_id, golden_sup_id FROM {rank_suppliers_by_dedup_key()}"
    )
    duplicates_sql += " WHERE dedup_rank > 1 AND name_normalized != ''"
    assert {tuple(sorted(pair)) for pair in query(tables, duplicates_sql)} <= set(
        scored
    )


def test_logistic_regression_preserves_feature_precision(spark):
    training_df = spark.range(200).selectExpr(
        "id >= 100 AS label", "id / 10000 AS feature"
    )
    probability = fit_probability(training_df, "label", [F.col("feature")])
    assert training_df.where((probability > 0.5) != F.col("label")).isEmpty()


def assert_best_of_all_active_materials(spark, data_dir):
    tables = Extracts(spark, data_dir)
    model = SubstituteModel(
        tables["material_master"],
        inputs.current_edges(tables, AS_OF),
        tables["plm_design"],
    )
    top_k = model.best(3).toPandas().sort_values(["component_material", "position"])
    components_df = create_dataframe(
        spark, {"material_id": "string"}, zip(top_k.component_material.unique())
    )
    active_df = (
        tables["material_master"]
        .where("lifecycle_status = 'ACTIVE'")
        .selectExpr("material_id AS alternate_id")
    )
    scored = model.score(components_df.crossJoin(active_df)).toPandas()
    expected = (
        scored.sort_values(["material_id", "score"], ascending=[True, False])
        .groupby("material_id")
        .head(3)
    )
    assert len(top_k) and top_k.score.tolist() == pytest.approx(
        expected.score.tolist(), rel=1e-12
    )
    return top_k


def test_top_substitutes_match_brute_force(spark, sample_dir):
    assert_best_of_all_active_materials(spark, sample_dir)


def test_top_substitutes_match_brute_force_with_frequent_words_and_parents(
    spark, given
):
    rng, materials, edges = random.Random(0), [], []
    for family in range(150):
        words, parents = rng.sample(range(14), 4), rng.sample(range(12), 4)
        for prefix, status in (
            ("OLD", "OBSOLETE"),
            ("NEW", "ACTIVE"),
            ("ALT", "ACTIVE"),
        ):
            description = " ".join(f"w{word}" for word in rng.sample(words, 3))
            attributes = (
                rng.choice(["ROH", "HALB", None]),
                rng.choice(["EA", "KG"]),
                str(rng.randrange(99)),
            )
            materials.append((f"{prefix}{family}", status, description, *attributes))
            edges += [
                (f"P{parent}", f"{prefix}{family}", 1)
                for parent in rng.sample(parents, 3)
            ]
    designs = [(family, f"OLD{family}", [f"NEW{family}"]) for family in range(100)]
    columns = (
        "material_id lifecycle_status description material_type uom standard_cost_usd"
    )
    tables = given(
        material_master=records(columns, *materials),
        plm_design=records(
            "record_id article_no alternates",
            *designs,
            modified_at="2024-01-01 00:00:00",
        ),
        **build_bom_tables(*edges),
    )
    for row in assert_best_of_all_active_materials(spark, tables).itertuples():
        parents_a, parents_b = (
            {edge[0] for edge in edges if edge[1] == material}
            for material in (row[1], row[3])
        )
        assert row.context_similarity == len(parents_a & parents_b) / len(
            parents_a | parents_b
        )


def build_dense_catalogue(given, num_components, num_candidates):
    """Build synthetic materials with 1-12 words from a 20-word vocabulary, plus 60 components with approved alternates."""
    rng = random.Random(0)

    def generate_attributes():
        description = " ".join(
            f"w{word}"
            for word in rng.sample(range(20), rng.choice([1, 5, 6, 6, 7, 12]))
        )
        return (
            description,
            rng.choice(["ROH", "ROH", None]),
            "EA",
            str(rng.randrange(999)),
        )

    materials = [
        (f"OLD{i}", "OBSOLETE", *generate_attributes())
        for i in range(60 + num_components)
    ]
    materials += [
        (f"TWIN{i}", "ACTIVE", materials[i][2], *generate_attributes()[1:])
        for i in range(60)
    ]
    materials += [
        (f"NEW{i}", "ACTIVE", *generate_attributes()) for i in range(num_candidates)
    ]
    designs = [(i, f"OLD{i}", [f"TWIN{i}"]) for i in range(60)]
    columns = (
        "material_id lifecycle_status description material_type uom standard_cost_usd"
    )
    return given(
        material_master=records(columns, *materials),
        plm_design=records(
            "record_id article_no alternates",
            *designs,
            modified_at="2024-01-01 00:00:00",
        ),
        **build_bom_tables(
            *[
                (f"P{int(material_id[-1]) % 2}", material_id, 1)
                for material_id, *_ in materials[:400]
            ]
        ),
    )


def test_top_substitutes_are_found_without_materializing_all_candidate_pairs(
    spark, given
):
    num_components, num_candidates = 40, 2000
    tables = Extracts(
        spark, build_dense_catalogue(given, num_components, num_candidates)
    )
    with scratch_scope(spark):
        model = SubstituteModel(
            tables["material_master"],
            inputs.current_edges(tables, AS_OF),
            tables["plm_design"],
        )
        top_k = model.best(3).toPandas().sort_values(["component_material", "position"])
        scratch_row_counts = Counter()
        for part_file in Path(
            urlparse(new_scratch_path(spark, "unused")).path
        ).parent.rglob("part-*.parquet"):
            scratch_row_counts[part_file.parent] += pq.read_metadata(part_file).num_rows
        components_df = create_dataframe(
            spark,
            {"material_id": "string"},
            [(f"OLD{60 + i}",) for i in range(num_components)],
        )
        active_df = tables["material_master"].where("lifecycle_status = 'ACTIVE'")
        scored = model.score(
            components_df.crossJoin(active_df.selectExpr("material_id AS alternate_id"))
        ).toPandas()
    sort_columns = ["material_id", "score", "description_similarity", "alternate_id"]
    expected = (
        scored.sort_values(sort_columns, ascending=[True, False, False, True])
        .groupby("material_id")
        .head(3)
    )
    assert max(scratch_row_counts.values()) < num_components * num_candidates / 8
    assert top_k.substitute_material.tolist() == expected.alternate_id.tolist()
    assert top_k.score.tolist() == expected.score.tolist()


def test_substitutes_recover_held_out_alternates(spark, given):
    rng = random.Random(0)
    families = range(60)
    held_out = range(40, 60)
    materials = [
        (
            f"{prefix}{family}",
            status,
            f"{rng.choice(['steel', 'brass'])} kind{family} size{family}",
            str(rng.randrange(1, 99)),
        )
        for family in families
        for prefix, status in (("OLD", "OBSOLETE"), ("NEW", "ACTIVE"))
    ]
    designs = [
        (family, f"OLD{family}", [f"NEW{family}"])
        for family in families
        if family not in held_out
    ]
    tables = given(
        material_master=records(
            "material_id lifecycle_status description standard_cost_usd", *materials
        ),
        plm_design=records(
            "record_id article_no alternates",
            *designs,
            modified_at="2024-01-01 00:00:00",
        ),
        **build_bom_tables(*[("PRODUCT", f"OLD{family}", 1) for family in families]),
    )
    best_df = learning.suggest_substitute_components(spark, tables, count=1)
    assert values(best_df, "component_material", "substitute_material") == [
        (f"OLD{n}", f"NEW{n}") for n in held_out
    ]


def test_every_component_without_usable_alternates_gets_active_substitutes(
    spark, sample_dir
):
    suggestions = learning.suggest_substitute_components(spark, sample_dir).collect()
    without_alternates = query(
        sample_dir,
        f"SELECT component_material FROM ({OBSOLETE_ALTERNATES}) WHERE usable_alternates = 0",
    )
    active_materials = query(
        sample_dir,
        "SELECT material_id FROM material_master WHERE lifecycle_status = 'ACTIVE'",
    )
    assert {(row.component_material,) for row in suggestions} == set(without_alternates)
    assert {(row.substitute_material,) for row in suggestions} <= set(active_materials)


@pytest.mark.parametrize("name", PLANS_BY_CATEGORY["Models"])
def test_models_handle_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, name):
    model = PLANS_BY_CATEGORY["Models"][name]
    assert model(spark, empty_dir).collect() == []
    df = model(spark, awkward_dir)
    estimates = np.array(
        values(df, *[column for column, dtype in df.dtypes if dtype == "double"]), float
    )
    assert estimates.size and np.isfinite(estimates).all() and (estimates >= 0).all()


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("predict_late_delivery", ["po_number", "line_number", "late_probability"]),
        ("predict_idle_stock", ["material_id", "plant", "idle_probability"]),
        ("impute_lead_times", ["material_id", "predicted_days"]),
    ],
)
def test_predictions_have_no_target_leakage(spark, tmp_path, name, columns):
    tables = generate_edge_case_tables(seed=1)
    before = (
        PLANS_BY_CATEGORY["Models"][name](
            spark, write_tables(tmp_path / "before", **tables)
        )
        .select(*columns)
        .collect()
    )

    holdout_orders = {
        row["po_number"]
        for row in tables["purchase_order_header"]
        if (row["po_date"] or "") >= "2024-07-01"
    }
    for line in tables["purchase_order_line"]:
        if line["po_number"] in holdout_orders:
            line.update(actual_delivery_date="2020-01-01", quantity_received=77)
    tables["inventory_balance"] = []
    for material in tables["material_master"]:
        if (
            name == "impute_lead_times"
            and (material["created_date"] or "2022") >= "2022"
        ):
            material["lead_time_days"] = "999"
    after = (
        PLANS_BY_CATEGORY["Models"][name](
            spark, write_tables(tmp_path / "after", **tables)
        )
        .select(*columns)
        .collect()
    )
    assert_same_rows(after, before)
