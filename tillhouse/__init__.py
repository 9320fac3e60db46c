"""PySpark data warehouse for an online store: ingestion, star schema, data quality checks and reporting."""
