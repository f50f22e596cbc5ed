"""Column expressions shared by the operators: strict parsing, exact arithmetic,
calendar attributes and display formatting. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""
