"""Reference data and code mappings for the source systems."""

# Valid units of measure for purchasing and inventory.
VALID_UNITS = (
    "EA",
    "KG",
    "L",
    "M",
    "PC",
    "SET",
    "BOX",
    "G",
    "ML",
    "FT",
    "LB",
    "TON",
    "ROL",
)

# Lifecycle statuses of a material that can no longer be purchased or manufactured.
UNAVAILABLE_STATUSES = ("OBSOLETE", "BLOCKED", "DISCONTINUED")

# Display labels for ERP material type codes.
MATERIAL_TYPE_LABELS = {
    "ROH": "Raw Material",
    "HALB": "Semi-Finished",
    "FERT": "Finished Good",
    "VERP": "Packaging",
    "HIBE": "MRO",
}

# Display labels for ERP procurement type codes.
PROCUREMENT_TYPE_LABELS = {"E": "External", "F": "In-House", "X": "Both"}

# Maps each engineering (PLM) maturity state to its ERP lifecycle status.
MATURITY_STATUSES = {
    "Draft": "PROTOTYPE",
    "Released": "ACTIVE",
    "Held": "BLOCKED",
    "Retired": "OBSOLETE",
    "Withdrawn": "DISCONTINUED",
}

# Maps supplier name tokens to the normalized form used for matching.
NAME_SYNONYMS = {"CORPORATION": "CORP", "SUPPLIES": "SUPPLY"}

# Stock aging buckets with inclusive upper bounds in days, and the fallback bucket for older or undated stock.
AGING_BUCKETS = {
    "0-30 days": 30,
    "31-90 days": 90,
    "91-180 days": 180,
    "181-365 days": 365,
}
OLDEST_BUCKET = "365+ days (excess/obsolete risk)"

# Data quality rule severities, most severe first.
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM")

FINISHED_GOOD = "FERT"
ERP_SYSTEM = "ERP_MAIN"
UNKNOWN_LABEL = "Unknown"
