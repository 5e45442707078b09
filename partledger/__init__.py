"""Spark jobs for a manufacturer's master data: materials, bills of materials, suppliers, orders and stock."""

__version__ = "0.1.0"
