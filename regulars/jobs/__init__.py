"""Batch jobs. Each reads its input, writes its results to a workspace and can be rerun safely."""
