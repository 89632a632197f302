"""Sales, customer and payment analytics."""
