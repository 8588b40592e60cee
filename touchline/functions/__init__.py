"""Column expressions for JSON, timestamps, request paths, names and arithmetic."""
