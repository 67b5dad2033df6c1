"""Batch jobs that read inputs from paths, compose operators and write the results."""
