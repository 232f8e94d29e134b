"""Column-level building blocks made of Spark built-in expressions."""
