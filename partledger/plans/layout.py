"""Output paths of the nightly jobs, relative to the output directory."""

BOM_EXPLOSION = "curated/bom_explosion"
CURATED_MATERIALS = "curated/material_master"
GOLDEN_SUPPLIERS = "curated/supplier_master"
AGING_MART = "curated/inventory_aging_mart"
CURATION_AUDIT = "curated/audit"

RULE_EXCEPTIONS = "exceptions/master_data_exceptions"
SUPPLIER_DUPLICATES = "exceptions/supplier_duplicates"
CURATION_EXCEPTIONS = "exceptions/curation_exceptions"

REPORTS = "reports"

# All directories written by each job.
JOB_OUTPUTS = {
    "bom": (
        BOM_EXPLOSION,
        f"{REPORTS}/bom_cost_rollup",
        f"{REPORTS}/bom_top_cost_products",
        f"{REPORTS}/bom_problem_components",
        f"{REPORTS}/bom_affected_products",
        f"{REPORTS}/bom_top_impact_components",
        f"{REPORTS}/bom_explosion_counts",
        f"{REPORTS}/bom_inputs",
    ),
    "quality": (
        RULE_EXCEPTIONS,
        f"{REPORTS}/dq_rule_counts",
        f"{REPORTS}/dq_scorecard",
        f"{REPORTS}/supplier_otd_ranking",
        f"{REPORTS}/supplier_otd_worst_ten",
        f"{REPORTS}/quality_inputs",
    ),
    "curation": (
        f"{CURATED_MATERIALS}.parquet",
        f"{CURATED_MATERIALS}.csv",
        f"{GOLDEN_SUPPLIERS}.parquet",
        f"{GOLDEN_SUPPLIERS}.csv",
        AGING_MART,
        SUPPLIER_DUPLICATES,
        CURATION_EXCEPTIONS,
        f"{REPORTS}/inventory_aging_summary",
        f"{REPORTS}/curation_inputs",
        CURATION_AUDIT,
    ),
}
