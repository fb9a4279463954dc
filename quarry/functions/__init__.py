"""Column expressions: name keys, hash families and time helpers."""
