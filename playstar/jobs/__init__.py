"""Batch jobs that read input, apply plans and write the results. All are safe to rerun."""
