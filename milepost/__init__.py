"""Fleet telemetry on Apache Spark: GPS ping ingestion, data cleaning and fleet analytics."""
