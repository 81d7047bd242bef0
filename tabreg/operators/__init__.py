"""Operators: fitted feature preparation, models, quality checks and profiles."""
