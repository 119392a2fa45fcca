"""DataFrame operators. They take DataFrames and column names and are independent of storage paths."""
