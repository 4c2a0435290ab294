"""Column expressions shared by the operators (adjacency line format)."""
