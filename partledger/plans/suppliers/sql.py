"""DuckDB reference queries that the tests compare the supplier reports against."""

from partledger.plans.sql import RUN_TS, is_blank, rank_suppliers_by_dedup_key

_STANDARDIZED_COLUMNS = f"""
    supplier_id AS sup_id, supplier_name AS sup_name, supplier_site AS site, country, tax_id, payment_terms, currency,
    risk_category AS risk_cat, certified, coalesce(single_source_flag = 'Y', false) AS is_single_source, active,
    created_date, coalesce(certified = 'Y', false) AS is_certified, coalesce(active = 'Y', false) AS is_active,
    'ERP_MAIN' AS src_system, {RUN_TS} AS load_ts"""

STANDARDIZED_SUPPLIERS = f"SELECT {_STANDARDIZED_COLUMNS} FROM supplier_master"

GOLDEN_SUPPLIERS = f"""
SELECT {_STANDARDIZED_COLUMNS}, name_normalized, dedup_key, dedup_rank, false AS is_duplicate_candidate
FROM {rank_suppliers_by_dedup_key()} WHERE dedup_rank = 1"""

DUPLICATE_CANDIDATES = f"""
SELECT supplier_id AS sup_id, supplier_name AS sup_name, country, tax_id, dedup_key, dedup_rank,
       'SUP-DUP-001' AS rule_id, 'Potential duplicate: same normalized name + country' AS detail
FROM {rank_suppliers_by_dedup_key()} WHERE dedup_rank > 1"""

_SURVIVORSHIP_FIELDS = ("tax_id", "payment_terms", "risk_category")
_SURVIVING_VALUES = ", ".join(
    f"arg_min({name}, dedup_rank) FILTER (NOT {is_blank(name)}) AS {name}"
    for name in _SURVIVORSHIP_FIELDS
)
_INHERITED_FIELD_COUNT = " + ".join(
    f"if(min(dedup_rank) FILTER (NOT {is_blank(name)}) > 1, 1, 0)"
    for name in _SURVIVORSHIP_FIELDS
)

SURVIVORSHIP = f"""
SELECT golden_sup_id AS sup_id, max(supplier_name) FILTER (dedup_rank = 1) AS sup_name, count(*) AS record_count,
       {_SURVIVING_VALUES}, count(*) FILTER (active = 'Y') > 0 AS any_active, {_INHERITED_FIELD_COUNT} AS fields_filled
FROM {rank_suppliers_by_dedup_key(group="name_normalized, coalesce(country, '')")} GROUP BY 1"""

ENTITY_CLUSTERS = f"""
WITH RECURSIVE records AS (
    SELECT *, upper(regexp_replace(tax_id, '[^A-Za-z0-9]', '', 'g')) AS tax FROM {rank_suppliers_by_dedup_key()}
), links AS (
    SELECT a.supplier_id AS one, b.supplier_id AS other FROM records a JOIN records b ON a.tax = b.tax AND a.tax != ''
    UNION
    SELECT a.supplier_id, b.supplier_id FROM records a JOIN records b
      ON a.name_normalized = b.name_normalized AND a.name_normalized != '' AND a.dedup_key = b.dedup_key
), connected AS (
    SELECT supplier_id AS start, supplier_id AS member FROM records
    UNION SELECT start, other FROM connected JOIN links ON one = member
)
SELECT start AS supplier_id, first(member ORDER BY created_date NULLS LAST, member) AS golden_sup_id,
       count(*) AS cluster_size
FROM connected JOIN supplier_master s ON s.supplier_id = member GROUP BY 1"""
