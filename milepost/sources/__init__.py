"""Data sources and sinks: input tables, landing files, stored tables and scratch storage."""
