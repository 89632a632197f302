"""Order delivery performance."""
