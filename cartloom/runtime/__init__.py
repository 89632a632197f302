"""What every job needs from its environment: a session, shared storage and concurrency."""
