"""I/O for reading input tables, publishing results and storing intermediate data."""
