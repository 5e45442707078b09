"""DuckDB reference queries used to test the input and output row counts of a complete refresh."""

from partledger.plans.bom.sql import COSTED_EXPLOSION
from partledger.plans.curation.sql import CURATED_MATERIALS, CURATION_EXCEPTIONS
from partledger.plans.inventory.sql import AGING_MART
from partledger.plans.quality.sql import EXCEPTIONS
from partledger.plans.sql import AS_OF, RUN_TS
from partledger.plans.suppliers.sql import DUPLICATE_CANDIDATES, GOLDEN_SUPPLIERS
from partledger.sources.schemas import ERP_EXTRACTS

PUBLISHED_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS output_name, '{job}' AS job, count(*) AS row_count FROM ({query})"
    for name, job, query in (
        ("bom_explosion", "bom", COSTED_EXPLOSION),
        ("rule_exceptions", "quality", EXCEPTIONS),
        ("curated_materials", "curation", CURATED_MATERIALS),
        ("golden_suppliers", "curation", GOLDEN_SUPPLIERS),
        ("supplier_duplicate_candidates", "curation", DUPLICATE_CANDIDATES),
        ("curation_exceptions", "curation", CURATION_EXCEPTIONS),
        ("inventory_aging_mart", "curation", AGING_MART),
    )
)

LOADED_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{job}' AS job, '{table}' AS table_name, count(*) AS rows_loaded, {AS_OF} AS as_of, {RUN_TS} AS run_ts"
    f" FROM {table}"
    for job, tables in {
        "bom": ("material_master", "bom_header", "bom_item"),
        "quality": ERP_EXTRACTS,
        "curation": (
            "material_master",
            "plant_material_view",
            "supplier_master",
            "inventory_balance",
        ),
    }.items()
    for table in tables
)
