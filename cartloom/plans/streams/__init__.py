"""Streaming pipelines, backfilled from the exports."""
