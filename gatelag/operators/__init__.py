"""Domain-independent DataFrame operators that scale to large and skewed data."""
