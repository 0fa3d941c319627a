"""Structured Streaming jobs that process files as they arrive in a directory.

Each job stores its checkpoint with its output, in ``<output>/_checkpoint``, and resumes from it on
restart. Without ``poll_seconds``, a job processes the available files and returns its table;
otherwise it keeps polling for new files. No watermarks are used, so late-arriving rows are never
dropped.
"""
