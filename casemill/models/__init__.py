"""Risk models and their evaluation metrics."""
