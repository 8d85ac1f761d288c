"""Batch jobs that read the given paths or DataFrames, then validate and write their results."""
