"""Storage I/O: input tables, raw files, job outputs and scratch tables."""
