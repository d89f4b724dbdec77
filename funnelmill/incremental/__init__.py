"""Incremental processing of update exports: merges, report refreshes and change tracking."""
