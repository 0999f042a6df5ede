"""Column helpers, exact and approximate order statistics, and size-checked joins."""
