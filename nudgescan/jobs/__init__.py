"""Batch jobs that read from the given input paths and write a result table."""
