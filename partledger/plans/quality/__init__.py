"""Data quality: the scorecard job, and reports on rule violations and table integrity."""
