"""Batch processing of the order change feed."""
