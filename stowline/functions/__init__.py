"""Column expressions. All except ``pair_distances`` use only Spark built-in functions."""
