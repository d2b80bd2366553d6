"""Batch jobs that compose the operators and write the results to the accounting tables."""
