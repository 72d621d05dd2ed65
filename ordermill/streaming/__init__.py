"""Structured Streaming jobs that incrementally update tables from file sources.

Each job processes the available data and exits, unless its ``pace`` sets a trigger interval.
Checkpoints are stored in the output directory, so the next run with the same output resumes where
the last one stopped. The ``sql`` directory has DuckDB reference queries that tests use to verify
the final results.
"""
