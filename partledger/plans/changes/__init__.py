"""Incremental jobs that merge changes into stored tables. Any batch can be safely retried after an interruption."""
