"""Column-expression helpers: exact decimal rounding, text parsing and status grading."""
