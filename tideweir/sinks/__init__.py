"""Output sinks. Every write is atomic, and repeating a write with the same idempotency token is a no-op."""
