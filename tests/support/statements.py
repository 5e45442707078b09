"""Reference DuckDB SQL used to validate each plan, keyed by plan name."""

from partledger.plans.bom import sql as bom_sql
from partledger.plans.changes import sql as changes_sql
from partledger.plans.curation import sql as curation_sql
from partledger.plans.ingestion import sql as ingestion_sql
from partledger.plans.inventory import sql as inventory_sql
from partledger.plans.purchasing import sql as purchasing_sql
from partledger.plans.quality import sql as quality_sql
from partledger.plans.refresh import sql as refresh_sql
from partledger.plans.suppliers import sql as suppliers_sql
from partledger.streaming import sql as streaming_sql

STATEMENTS = {
    "bom_costing_job": bom_sql.COSTED_EXPLOSION,
    "quality_scorecard_job": quality_sql.SCORECARD_WITH_TOTAL,
    "material_curation_job": curation_sql.CURATION_AUDIT,
    "nightly_refresh_with_restart": refresh_sql.PUBLISHED_ROW_COUNTS,
    "job_input_audit": refresh_sql.LOADED_ROW_COUNTS,
    "quality_gate_job": quality_sql.RELEASE_OUTCOMES,
    "material_merge_job": curation_sql.MERGED_MATERIALS,
    "ingest_supplier_extracts": ingestion_sql.INGESTED_SUPPLIERS,
    "ingest_stock_extracts": ingestion_sql.INGESTED_STOCK,
    "extract_load_audit": ingestion_sql.LOAD_AUDIT,
    "extract_type_inference": ingestion_sql.INFERRED_TYPES,
    "bom_cost_rollup": bom_sql.COST_ROLLUP,
    "bom_top_cost_products": bom_sql.TOP_COST_PRODUCTS,
    "bom_cost_drivers": bom_sql.COST_DRIVERS,
    "bom_affected_products": bom_sql.AFFECTED_PRODUCTS,
    "bom_obsolete_impact": bom_sql.OBSOLETE_IMPACT,
    "bom_top_impact_components": bom_sql.TOP_IMPACT_COMPONENTS,
    "bom_explosion_counts": bom_sql.EXPLOSION_COUNTS,
    "bom_cost_by_quarter": bom_sql.COST_BY_QUARTER,
    "bom_bottom_up_cost": bom_sql.BOTTOM_UP_COST,
    "risky_supplier_product_exposure": bom_sql.RISKY_SUPPLIER_EXPOSURE,
    "bom_exploded_paths": bom_sql.EXPLODED_PATHS,
    "bom_indented_explosion": bom_sql.INDENTED_EXPLOSION,
    "bom_where_used_closure": bom_sql.WHERE_USED_CLOSURE,
    "bom_cycles": bom_sql.CYCLES,
    "bom_low_level_codes": bom_sql.LOW_LEVEL_CODES,
    "bom_structure_changes": bom_sql.STRUCTURE_CHANGES,
    "bom_validity_overlaps": bom_sql.VALIDITY_OVERLAPS,
    "bom_validity_gaps": bom_sql.VALIDITY_GAPS,
    "similar_boms": bom_sql.SIMILAR_BOMS,
    "bom_cumulative_lead_time": bom_sql.CUMULATIVE_LEAD_TIME,
    "bom_leaf_requirements": bom_sql.LEAF_REQUIREMENTS,
    "bom_phantom_pick_lists": bom_sql.PHANTOM_PICK_LISTS,
    "bom_net_requirements": bom_sql.NET_REQUIREMENTS,
    "bom_buildable_quantity": bom_sql.BUILDABLE_QUANTITY,
    "bom_plant_gaps": bom_sql.PLANT_GAPS,
    "obsolete_material_exposure": bom_sql.OBSOLETE_EXPOSURE,
    "obsolete_component_alternates": bom_sql.OBSOLETE_ALTERNATES,
    "unused_materials": bom_sql.UNUSED_MATERIALS,
    "dq_exceptions": quality_sql.EXCEPTIONS,
    "dq_material_basic_rules": quality_sql.MATERIAL_BASIC_EXCEPTIONS,
    "dq_material_planning_rules": quality_sql.MATERIAL_PLANNING_EXCEPTIONS,
    "dq_material_plant_rule": quality_sql.MATERIAL_PLANT_EXCEPTIONS,
    "dq_bom_rules": quality_sql.BOM_EXCEPTIONS,
    "dq_supplier_rules": quality_sql.SUPPLIER_EXCEPTIONS,
    "dq_inventory_rules": quality_sql.INVENTORY_EXCEPTIONS,
    "dq_purchasing_rules": quality_sql.PURCHASING_EXCEPTIONS,
    "dq_user_sql_rules": quality_sql.STEWARD_EXCEPTIONS,
    "dq_rule_counts": quality_sql.RULE_COUNTS,
    "dq_scorecard_by_domain": quality_sql.DOMAIN_SCORECARD,
    "dq_scorecard_by_plant": quality_sql.PLANT_SCORECARD,
    "dq_steward_worklist": quality_sql.STEWARD_WORKLIST,
    "dq_violation_trend": quality_sql.VIOLATION_TREND,
    "dq_referential_integrity": quality_sql.REFERENTIAL_INTEGRITY,
    "dq_repeated_keys": quality_sql.DUPLICATE_KEYS,
    "dq_stock_reconciliation": quality_sql.STOCK_RECONCILIATION,
    "standardize_materials": curation_sql.STANDARDIZED_MATERIALS,
    "curated_materials": curation_sql.CURATED_MATERIALS,
    "curation_exceptions": curation_sql.CURATION_EXCEPTIONS,
    "completeness_by_planner": curation_sql.COMPLETENESS_BY_PLANNER,
    "conform_erp_and_plm": curation_sql.CONFORMED_MATERIALS,
    "reconcile_erp_with_plm": curation_sql.ERP_PLM_DISAGREEMENTS,
    "near_duplicate_materials": curation_sql.NEAR_DUPLICATE_MATERIALS,
    "standardize_suppliers": suppliers_sql.STANDARDIZED_SUPPLIERS,
    "supplier_duplicate_candidates": suppliers_sql.DUPLICATE_CANDIDATES,
    "golden_suppliers": suppliers_sql.GOLDEN_SUPPLIERS,
    "supplier_survivorship": suppliers_sql.SURVIVORSHIP,
    "supplier_entity_clusters": suppliers_sql.ENTITY_CLUSTERS,
    "supplier_otd_ranking": purchasing_sql.OTD_RANKING,
    "supplier_otd_worst_ten": purchasing_sql.OTD_WORST_TEN,
    "supplier_otd_monthly_trend": purchasing_sql.OTD_MONTHLY_TREND,
    "golden_supplier_performance": purchasing_sql.GOLDEN_SUPPLIER_PERFORMANCE,
    "lead_time_accuracy": purchasing_sql.LEAD_TIME_ACCURACY,
    "purchase_price_variance": purchasing_sql.PRICE_VARIANCE,
    "purchase_price_outliers": purchasing_sql.PRICE_OUTLIERS,
    "overdue_order_backlog": purchasing_sql.ORDER_BACKLOG,
    "material_sourcing_concentration": purchasing_sql.SOURCING_CONCENTRATION,
    "inventory_aging_mart": inventory_sql.AGING_MART,
    "inventory_aging_summary": inventory_sql.AGING_SUMMARY,
    "inventory_risk_subtotals": inventory_sql.RISK_SUBTOTALS,
    "aging_mart_backfill": inventory_sql.AGING_TREND,
    "inventory_bucket_migration": inventory_sql.BUCKET_MIGRATION,
    "inventory_turnover_mart": inventory_sql.TURNOVER_MART,
    "inventory_abc_classes": inventory_sql.ABC_CLASSES,
    "inventory_xyz_classes": inventory_sql.XYZ_CLASSES,
    "reorder_shortages": inventory_sql.REORDER_SHORTAGES,
    "material_master_upsert": changes_sql.UPSERTED_MATERIALS,
    "material_history_scd2": changes_sql.MATERIAL_HISTORY,
    "material_change_detection": changes_sql.MATERIAL_DIFFERENCES,
    "orders_against_material_history": changes_sql.ORDERS_WHILE_UNAVAILABLE,
    "golden_supplier_upsert": changes_sql.SUPPLIER_CROSS_REFERENCE,
    "exception_register_merge": changes_sql.EXCEPTION_REGISTER,
    "stream_material_current_state": streaming_sql.MATERIAL_CURRENT_STATE,
    "stream_material_rule_alerts": streaming_sql.MATERIAL_RULE_ALERTS,
    "stream_daily_change_audit": streaming_sql.DAILY_CHANGE_AUDIT,
    "stream_obsolescence_alerts": streaming_sql.OBSOLESCENCE_ALERTS,
    "stream_supplier_duplicate_watch": streaming_sql.SUPPLIER_DUPLICATE_GROUPS,
    "stream_order_line_matching": streaming_sql.ASSEMBLED_ORDERS,
    "stream_supplier_otd": streaming_sql.OTD_BY_PLANT,
    "stream_stock_extract_aging": streaming_sql.CURRENT_STOCK_POSITIONS,
}
