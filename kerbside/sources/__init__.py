"""Readers with fixed schemas, and the stores the jobs write."""
