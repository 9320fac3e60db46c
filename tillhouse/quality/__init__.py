"""Data quality checks for the models, and reports for diagnosing failures."""
