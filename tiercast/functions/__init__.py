"""Column expressions: weights, date parts and stay features. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
