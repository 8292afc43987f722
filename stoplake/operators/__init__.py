"""Domain-agnostic DataFrame operators that take column names and tolerate skewed keys."""
