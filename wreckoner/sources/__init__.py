"""I/O for input tables, CSV files, result files, models and shared storage."""
