"""Batch jobs that run plans and write, publish or merge the results."""
