"""Batch jobs. Each reads its input paths, chains operators, writes the result and returns the written data."""
