"""Column expressions used across jobs; all built-ins, so they stay in generated code."""
