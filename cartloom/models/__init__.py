"""Models trained on Spark for forecasting, review text, delivery times and clustering."""
