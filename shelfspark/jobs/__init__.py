"""Batch jobs. Each reads from and writes to the given paths and reports its metrics."""
