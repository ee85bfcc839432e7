"""Column-level building blocks made only of Spark built-in functions."""
