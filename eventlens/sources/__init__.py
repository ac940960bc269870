"""Data sources and sinks: the landing folder, the warehouse, tick topics and scratch storage."""
