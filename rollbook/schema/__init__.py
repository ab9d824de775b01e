"""Table schemas and constraints."""
