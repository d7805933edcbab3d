"""Gradient-boosted trees on MLlib: input preparation, presets, early stopping, cross-validation and saved scorers."""
