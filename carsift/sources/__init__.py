"""I/O for input tables, JSON Lines, published tables and scratch space."""
