"""Column expressions: football helpers, general column helpers and URL parts."""
