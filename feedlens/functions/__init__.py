"""Column -> Column building blocks, all made of Spark built-in expressions."""
