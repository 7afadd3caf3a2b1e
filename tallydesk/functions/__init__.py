"""Column expressions shared by the operators, all based on built-in Spark functions."""
