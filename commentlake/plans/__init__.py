"""Batch jobs. Each composes operators, writes to a caller-supplied location, and is safe to rerun."""
