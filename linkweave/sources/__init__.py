"""Reading raw adjacency dumps and writing tables and text."""
