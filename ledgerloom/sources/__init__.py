"""Data sources and sinks: landing files, extracts and the warehouse."""
