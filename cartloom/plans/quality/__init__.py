"""Data quality reports on constraint violations and inconsistent rows."""
