"""Structured Streaming jobs. Each incrementally updates a table as files arrive and returns that table.

A job's checkpoint and tables are stored under ``streams`` in its output directory, so rerunning it with the same
directory resumes from the checkpoint. Master data corrections can arrive weeks late and must never be dropped, so no
job sets a watermark.
"""
