"""Column-level functions: numbers, dates, symbols and lineage stamps."""
