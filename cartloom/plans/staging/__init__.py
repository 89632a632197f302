"""Transformations from raw tables to staging tables."""
