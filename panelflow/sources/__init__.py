"""Typed scans of the input tables and the partitioned result table."""
