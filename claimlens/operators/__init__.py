"""DataFrame operators: each takes a DataFrame (and optional columns) and returns a DataFrame."""
