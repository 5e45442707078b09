"""Nightly refresh: a resumable pipeline that runs the BOM, quality and curation jobs."""
