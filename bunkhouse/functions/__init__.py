"""Column expressions that use Spark's built-in functions to avoid Python UDF overhead."""
