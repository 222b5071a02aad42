"""Column expressions.  Everything here is a built-in Spark expression, so it runs
inside whole-stage code generation and works unchanged on streaming DataFrames."""
