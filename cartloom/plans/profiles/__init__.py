"""Exact and approximate profiles of the source tables."""
