"""Data quality checks for files, staged rows, referential integrity and duplicate dimension members."""
