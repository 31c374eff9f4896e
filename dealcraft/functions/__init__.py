"""Column expressions built from Spark's own functions (they run in the JVM, inside code generation)."""
