"""Table operators: DataFrame transformations that take column names as arguments."""
