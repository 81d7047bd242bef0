"""Column expressions shared by the operators: missing values, folds, metrics."""
