"""Input table readers and idempotent, crash-safe result storage."""
