"""Column expressions for JSON, numbers, tags and words. All are evaluated in the JVM."""
