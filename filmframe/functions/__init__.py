"""Column expressions. The parsers run in the JVM and return null for malformed input."""
