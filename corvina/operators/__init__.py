"""Reusable DataFrame operators: unpivot and indicator columns, frequency
index and one-hot arrays, the interval lookup join, size-checked broadcast."""
