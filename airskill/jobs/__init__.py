"""Batch jobs that keep a warehouse up to date. Each job is safe to rerun after a failure."""
