"""Generic DataFrame operators, parameterised by keys, columns and thresholds, with no credit-specific logic."""
