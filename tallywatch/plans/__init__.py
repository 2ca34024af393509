"""Batch jobs that persist their results to a `Store`. All are safe to interrupt and rerun."""
