"""Storage I/O for input tables, source files, published reports and stored tables."""
