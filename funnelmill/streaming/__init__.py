"""Structured Streaming jobs that keep tables up to date between daily runs.

These jobs do not use watermarks, because rows may arrive months late and must not be dropped. Results are
independent of arrival order, batch size and restarts.
"""
