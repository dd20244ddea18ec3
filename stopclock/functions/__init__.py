"""Column expressions that are evaluated in Spark and return null for malformed values instead of failing."""
