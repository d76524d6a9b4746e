"""Jobs: each reads the input tables and returns its result as a DataFrame."""
