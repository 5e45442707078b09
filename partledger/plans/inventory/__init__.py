"""Inventory: the aging mart and reports on stock value and shortages."""
