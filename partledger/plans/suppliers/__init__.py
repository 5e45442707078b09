"""Supplier standardization, duplicate detection and merging."""
