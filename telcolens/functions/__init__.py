"""Column expressions used across jobs; every one is a built-in Spark expression."""
