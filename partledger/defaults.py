"""Default run parameters. Jobs never read the system clock, so their output is deterministic for a given input."""

from datetime import date, datetime

# Snapshot date of the ERP extracts.
AS_OF = date(2024, 12, 31)

# Run timestamp written to standardized rows and audit records.
RUN_TS = datetime(2024, 12, 31)

# Maximum number of bill of materials levels traversed during costing.
MAX_DEPTH = 5

# Comparison dates for period-over-period reports.
PRIOR_YEAR_END = date(2023, 12, 31)
QUARTER_ENDS = (
    date(2024, 3, 31),
    date(2024, 6, 30),
    date(2024, 9, 30),
    date(2024, 12, 31),
)

# Last date covered by the change feed.
FEED_END = date(2025, 3, 31)
