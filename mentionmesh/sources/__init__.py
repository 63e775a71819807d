"""Data sources and sinks: input tables, zip archives and the graph store."""
