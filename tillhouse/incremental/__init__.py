"""Incremental updates of stored tables from new batches, without a full rebuild."""
