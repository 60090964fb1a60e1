"""Jobs that work from stored predictions without retraining the base models."""
