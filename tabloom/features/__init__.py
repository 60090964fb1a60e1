"""Feature transformers that are fitted once on training data and applied consistently to any split."""
