"""Structured Streaming jobs that keep warehouse tables up to date.

Each job takes streaming DataFrames and returns a writer with its sink and checkpoint configured;
the caller sets a trigger and starts it. No job uses a watermark, so late data is never dropped.
All sinks are idempotent, so a restart neither loses nor duplicates rows.
"""
