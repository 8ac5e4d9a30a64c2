"""Column expressions for timestamp parsing, exact rounding and strict JSON parsing."""
