"""Customer and seller geocoding, and city name normalization."""
