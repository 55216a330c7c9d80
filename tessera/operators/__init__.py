"""Table-level operators composed from DataFrame calls."""
