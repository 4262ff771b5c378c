"""Batch jobs that read from input directories, apply operators and write the results."""
