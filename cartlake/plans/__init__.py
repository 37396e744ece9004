"""Batch jobs that read tables, compose operators and write the results. All are safe to rerun."""
