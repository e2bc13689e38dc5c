"""Column-expression building blocks (JVM-side, inside whole-stage codegen)."""
