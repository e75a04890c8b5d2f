"""Column expressions for cleaning vendor text. All use built-in Spark functions and never raise."""
