"""Batch jobs that compose operators and write their output tables. Each is safe to rerun."""
