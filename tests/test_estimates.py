"""Tests that sketch-based reports match exact results within their stated error bounds."""

import math

import pytest

from partledger.plans.purchasing import delivery, spend
from partledger.plans.quality.reports import approx_column_profile
from partledger.plans.sql import PLACED_LINES, is_blank
from partledger.sources.schemas import ERP_EXTRACTS
from tests.support.comparison import query


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    """Index rows by their first two columns, asserting that the key is unique."""
    rows_by_key = {tuple(row[:2]): tuple(row[2:]) for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def is_close(estimate, exact):
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_column_profile(spark, data_dir):
    sql = " UNION ALL ".join(
        f"""SELECT '{table}', '{name}', count(*), count(*) FILTER ({is_blank(f"{name}::VARCHAR")}),
                   count(DISTINCT {name}) FILTER (NOT {is_blank(f"{name}::VARCHAR")}) FROM {table}"""
        for table, columns in ERP_EXTRACTS.items()
        for name in columns
    )
    exact = index_by_key(query(data_dir, sql))
    profile = index_by_key(approx_column_profile(spark, data_dir).collect())
    assert profile.keys() == exact.keys()
    assert all(
        profile[key][:2] == exact[key][:2] and is_close(profile[key][2], exact[key][2])
        for key in exact
    )


def test_sourcing_breadth(spark, data_dir):
    sql = f"""
        SELECT plant, month, count(*), count(DISTINCT material_id), count(DISTINCT supplier_id)
        FROM (SELECT *, date_trunc('month', po_date)::DATE AS month FROM {PLACED_LINES})
        WHERE plant IS NOT NULL AND month IS NOT NULL GROUP BY ROLLUP (plant, month) HAVING count(*) > 0"""
    exact = index_by_key(query(data_dir, sql))
    estimates = index_by_key(spend.approx_sourcing_breadth(spark, data_dir).collect())
    assert estimates.keys() == exact.keys()
    assert all(
        estimates[key][0] == exact[key][0]
        and all(map(is_close, estimates[key], exact[key]))
        for key in exact
    )


def test_delay_quantiles(spark, data_dir):
    sql = f"""
        SELECT plant, risk_category, list_sort(list(actual_delivery_date - promised_delivery_date))
        FROM {PLACED_LINES} JOIN supplier_master USING (supplier_id)
        WHERE actual_delivery_date - promised_delivery_date IS NOT NULL GROUP BY 1, 2"""
    exact = index_by_key(query(data_dir, sql))
    estimates = index_by_key(
        delivery.approx_delivery_delay_quantiles(spark, data_dir).collect()
    )
    assert estimates.keys() == exact.keys()
    for key, (delays,) in exact.items():
        count, *quantiles = estimates[key]
        assert count == len(delays) and quantiles == sorted(quantiles)
        for prob, days in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                days
                in delays[
                    max(math.floor((prob - 0.005) * count) - 1, 0) : math.ceil(
                        (prob + 0.005) * count
                    )
                ]
            )


@pytest.mark.parametrize("min_share", [0.01, 0.08])
def test_most_ordered_materials(spark, data_dir, min_share):
    sql = f"""
        SELECT plant, material_id, count(*), sum(count(*)) OVER (PARTITION BY plant) FROM {PLACED_LINES}
        WHERE plant IS NOT NULL AND material_id IS NOT NULL GROUP BY 1, 2"""
    exact = index_by_key(query(data_dir, sql))
    estimates = index_by_key(
        spend.approx_most_ordered_materials(
            spark, data_dir, min_share=min_share
        ).collect()
    )
    assert {
        key
        for key, (lines, plant_lines) in exact.items()
        if lines >= min_share * plant_lines
    } <= estimates.keys()
    for key, (estimate, plant_lines) in estimates.items():
        assert (
            plant_lines == exact[key][1]
            and exact[key][0] >= 0.8 * min_share * plant_lines
        )
        assert abs(estimate - exact[key][0]) <= 0.1 * min_share * plant_lines
