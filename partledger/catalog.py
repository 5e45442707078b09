"""Registry of all named reports, jobs and streams, grouped by category."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from partledger.plans import learning
from partledger.plans.bom import costs, planning, structure
from partledger.plans.bom import job as bom_job
from partledger.plans.changes import materials as material_changes
from partledger.plans.changes import register
from partledger.plans.changes import suppliers as supplier_changes
from partledger.plans.curation import job as curation_job
from partledger.plans.curation import merge_job, stages
from partledger.plans.ingestion import landed_files, raw_zone
from partledger.plans.inventory import reports as inventory_reports
from partledger.plans.purchasing import delivery, spend
from partledger.plans.quality import gate_job
from partledger.plans.quality import job as quality_job
from partledger.plans.quality import reports as quality_reports
from partledger.plans.refresh import job as refresh_job
from partledger.plans.suppliers import records
from partledger.streaming import materials, obsolescence, purchasing, stock

Plan = Callable[..., DataFrame]


def discover_plans(*modules: ModuleType) -> dict[str, Plan]:
    """Return the modules' public functions whose first parameters are ``spark, data_dir``, in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


PLANS_BY_CATEGORY = {
    "Nightly jobs": discover_plans(bom_job, quality_job, curation_job, refresh_job),
    "Ingestion": discover_plans(raw_zone, landed_files),
    "Bills of materials": discover_plans(costs, structure, planning),
    "Data quality": discover_plans(quality_reports, gate_job),
    "Materials": discover_plans(stages, merge_job),
    "Suppliers": discover_plans(records),
    "Purchasing": discover_plans(delivery, spend),
    "Inventory": discover_plans(inventory_reports),
    "Incremental merges": discover_plans(material_changes, supplier_changes, register),
    "Streams": discover_plans(materials, obsolescence, purchasing, stock),
    "Models": discover_plans(learning),
}

PLANS = {
    name: plan for plans in PLANS_BY_CATEGORY.values() for name, plan in plans.items()
}
