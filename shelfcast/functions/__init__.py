"""Column expressions that use only Spark built-ins, so they stay within whole-stage code generation."""
