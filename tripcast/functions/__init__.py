"""Column expressions.  All are native Spark expressions, so they stay inside
whole-stage code generation; none evaluates Python per row."""
