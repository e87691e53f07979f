"""Column expressions: date strings, schedule steps, strict casts and URIs."""
