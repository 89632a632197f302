"""Readers and writers: Parquet exports, CSV files, warehouse tables and the run log."""
