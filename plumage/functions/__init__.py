"""Column expressions: name splitting and count parsing."""
