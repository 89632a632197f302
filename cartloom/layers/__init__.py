"""Builders for the three persisted warehouse layers: raw, staging and marts."""
