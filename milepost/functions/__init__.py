"""Column expressions for timestamps, geospatial data and raw text parsing. All of them run inside the JVM."""
