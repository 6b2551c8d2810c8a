"""Column expressions: strict parsing, numeric coercion, calendar parts, statistics."""
