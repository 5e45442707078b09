"""Detect and redact PII using strict patterns plus gradient-boosted trees that classify candidate spans."""
