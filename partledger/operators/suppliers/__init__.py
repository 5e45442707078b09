"""Supplier operators: duplicate detection, delivery performance and sourcing risk."""
