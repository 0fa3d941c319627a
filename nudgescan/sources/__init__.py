"""Data sources: input tables, annotation files and the web."""
