"""Customer analytics for subscription businesses on Spark DataFrames."""

__version__ = "0.1.0"
