"""Column expressions and helpers for building them."""
