"""Feature tables for products, customers and order lines."""
