"""Exact similarity joins. Candidates are joined on signatures that every matching pair is guaranteed to share."""
