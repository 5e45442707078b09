"""Ingestion: load CSV extracts and landed files, quarantine malformed records, and audit each load."""
