"""File I/O for input tables, feeds and scratch tables."""
