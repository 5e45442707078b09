"""Material master standardization, curation, change history and reconciliation with engineering data."""
