"""Domain-agnostic DataFrame operators that are robust to skewed keys and groups."""
