"""Data quality rules, exceptions, scorecards and table-level checks."""
