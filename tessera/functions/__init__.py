"""Column expressions, all built from Spark's native functions so they stay inside
whole-stage code generation."""
