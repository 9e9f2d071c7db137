"""Batch jobs. Each validates its input paths, applies a plan, writes the result and returns the written data."""
