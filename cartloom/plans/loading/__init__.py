"""CSV ingestion into the raw tables."""
