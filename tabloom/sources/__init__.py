"""I/O utilities for input tables, CSV files, JSON columns, scratch storage and job outputs."""
