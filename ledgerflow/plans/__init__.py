"""Batch jobs. Each takes its sources and targets from the caller and is safe to rerun."""
