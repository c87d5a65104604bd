"""Incremental jobs: structured streams over arriving files and merges of delivered batches."""
