"""Customer review analysis."""
