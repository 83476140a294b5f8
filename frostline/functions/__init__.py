"""Column expressions for batch and streaming queries. All run in the JVM, and none raises on malformed data."""
