"""Models fitted with MLlib: match forecasts, shot quality and playing styles."""
