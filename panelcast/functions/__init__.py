"""Column expressions: calendar arithmetic, statistics and vectorised helpers."""
